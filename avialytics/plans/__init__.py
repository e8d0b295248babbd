"""The jobs: flight economics, operational questions, breakdowns and data quality.

Each function takes an :class:`~avialytics.sources.tables.AirlineTables` and
parameters and returns a lazy DataFrame; nothing runs until an action.
"""

"""The combined report holds exactly the rows of every question: parsing its JSON
answers back gives each question's own result, on the regular tables and on the
copy with nulls and repeats."""

import collections
import decimal
import json

import pytest

from avialytics.plans import report
from avialytics.sources.tables import load_tables


def _plain(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def _bag(dicts):
    return collections.Counter(tuple(sorted((k, _plain(v)) for k, v in d.items())) for d in dicts)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_report_round_trips_every_question(spark, data_root, folder_name):
    t = load_tables(spark, str(data_root / folder_name))
    rows = report.unit_questions_report(t).collect()
    by_question = collections.defaultdict(list)
    positions = {}
    for r in rows:
        by_question[r.question].append(json.loads(r.answer, parse_float=float))
        positions[r.question] = r.position
    names = [name for name, _ in report.QUESTIONS]
    for position, (name, question) in enumerate(report.QUESTIONS, start=1):
        expected = [row.asDict() for row in question(t).collect()]
        assert _bag(by_question.get(name, [])) == _bag(expected), name
        if expected:
            assert positions[name] == position
    assert set(by_question) <= set(names)

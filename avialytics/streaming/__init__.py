"""Jobs that follow tables as their rows arrive."""

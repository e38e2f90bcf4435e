"""Jobs that track loan history across month-ends."""

"""Test spell detection (gaps and islands) against a day-by-day reference implementation."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

from pyspark.sql.functions import col

from rostermart.operators.spells import find_spells
from tests.support import day, make_df, rows_of


def test_spells_span_block_boundaries_date_gaps_and_unix_epoch(spark):
    rng = random.Random(9)
    records = [
        (
            employee_id,
            day("1969-06-01") + timedelta(days=rng.randrange(span_days)),
            rng.random() < flag_rate,
        )
        for employee_id, (span_days, flag_rate) in enumerate(
            [(400, 0.2), (400, 0.9), (400, 1), (400, 0), (30_000, 0.5), (1, 0.5)]
        )
        for _ in range(500)
    ]
    daily_flags = defaultdict(bool)
    for employee_id, event_date, is_flagged in records:
        daily_flags[employee_id, event_date] |= is_flagged
    expected, spell_counts = [], defaultdict(int)
    for (employee_id, is_flagged), group in groupby(
        sorted(daily_flags), lambda key: (key[0], daily_flags[key])
    ):
        if is_flagged:
            spell_dates = [event_date for _, event_date in group]
            spell_counts[employee_id] += 1
            expected.append(
                (
                    employee_id,
                    spell_dates[0],
                    spell_dates[-1],
                    len(spell_dates),
                    spell_counts[employee_id],
                )
            )
    df = make_df(spark, "who int, day date, flag boolean", records)
    assert rows_of(find_spells(df, "who", "day", col("flag"))) == expected

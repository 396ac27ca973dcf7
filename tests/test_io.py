"""CSV rendering and files read back to the same rows."""

import tempfile

from keyloom import jobs


def test_scenario_window_never_beyond(spark, sf001):
    rows = jobs.scenario_date_window(spark, sf001).collect()
    assert rows
    for r in rows:
        assert (r["window_end"] - r["window_start"]).days == r["days"]

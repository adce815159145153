"""Landing, schema checks, labels and Stata round trips.

The small tables built here are made up for the tests.
"""

import pandas as pd
import pytest
from rosterflow.sources.tables import MissingColumnsError, harmonize_roster, read_table


def test_missing_required_columns_are_named_together(spark, small_dir):
    raw = read_table(spark, small_dir, "roster").drop("M4", "hhweight", "departement")
    with pytest.raises(MissingColumnsError) as err:
        harmonize_roster(raw)
    assert set(err.value.missing) == {"M4", "hhweight"}

"""Test that label rules produce the same result whether evaluated inline or matched with a join."""

from tests.comparison import assert_tables_equal, run_reference_sql
from tillroll.plans.labels.rules import apply_rules
from tillroll.schema import LABEL_RULES
from tillroll.sources.tables import load_feeds, read_table


def test_rules_above_inline_limit_match_reference(spark, odd_dir):
    expected = run_reference_sql("apply_label_rules", odd_dir)
    joined_df = apply_rules(
        load_feeds(spark, odd_dir),
        read_table(spark, odd_dir, LABEL_RULES),
        max_inline_rules=3,
    )
    assert_tables_equal(joined_df.select(*expected.column_names), expected)

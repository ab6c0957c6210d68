"""Test the flattened event schema and the layouts projected from it."""

from datetime import date

import pytest
from clickweir.plans.layout_drafts import evaluate_drafts
from tests.comparing import assert_rows
from tests.samples import event, table, utc

CART = "com.Shop/the-cart/jsonschema"
REGISTRY = {
    f"iglu:{CART}/1-0-0": {
        "properties": {
            "total": {"type": "integer"},
            "box": {"properties": {"w": {"type": "integer"}}},
        }
    },
    f"iglu:{CART}/1-1-0": {
        "properties": {
            "total": {"type": "number"},
            "box": {"properties": {"h": {"type": "integer"}}},
            "tags": {"type": "array", "items": {"type": "string"}},
            "free form": {"type": "object"},
        }
    },
    f"iglu:{CART}/2-0-0": {},
}


def test_drafts_report_preserved_and_lost_values_per_leaf_field(spark, tmp_path):
    events_df = spark.sql(
        """VALUES ('a', 1.25D, array(named_struct('n', 1, 'tags', array('x', 'x', NULL)),
                                     named_struct('n', 300, 'tags', NULL))),
                  ('a', NULL, NULL) AS events(event_id, price, items)"""
    )
    layouts = [
        "items ARRAY<STRUCT<n: TINYINT, tags: ARRAY<STRING>, gone: INT>>, price DECIMAL(9,8), Event_Id STRING",
        "event_id INT, price STRUCT<cents: INT>",
        "price FLOAT",
        "price",
        None,
    ]
    drafts_df = table(
        spark,
        "layout_drafts",
        [{"layout_id": n, "layout": ddl} for n, ddl in enumerate(layouts)],
    )
    expected = [
        (0, "items.n", "1", 1),
        (0, "items.n", None, 1),
        (0, "items.tags", "x", 2),
    ]
    expected += [
        (0, "price", "1.25000000", 1),
        (1, "event_id", None, 2),
        *((n, None, None, None) for n in (2, 3, 4)),
    ]
    assert_rows(evaluate_drafts(events_df, drafts_df, str(tmp_path)), expected)
    assert spark.read.parquet(f"{tmp_path}/draft_1").dtypes == [
        ("event_id", "int"),
        ("price", "struct<cents:int>"),
    ]

import json
import random

import pytest
from farelake.nested.names import snake_case
from farelake.tables.table import Table


@pytest.fixture
def deliveries(frame):
    """Return a factory that builds a batch DataFrame from Python values or raw JSON strings."""

    def build_batch(*documents, batch_no=1):
        doc_texts = [
            d if d is None or isinstance(d, str) else json.dumps(d) for d in documents
        ]
        rows = [
            (batch_no * 100 + i, batch_no, text) for i, text in enumerate(doc_texts)
        ]
        return frame("delivery_id bigint, batch_no int, doc_text string", *rows)

    return build_batch


def count_orphans(warehouse, child_table, parent_table):
    parent_ids_df = warehouse.read(parent_table).selectExpr("_row_id AS _parent_id")
    return (
        warehouse.read(child_table)
        .join(parent_ids_df, "_parent_id", "left_anti")
        .count()
    )


@pytest.mark.parametrize(
    ("key", "name"),
    [
        ("Trip_Dropoff_DateTime", "trip_dropoff_date_time"),
        ("cabID", "cab_id"),
        ("Dispatch Note (free)", "dispatch_note_free"),
        ("__a__b2C", "a_b2_c"),
        ("éA", "a"),
        ("名", "field"),
    ],
)
def test_snake_case(key, name):
    assert snake_case(key) == name


def random_json(rng, depth):
    """Generate a random JSON value with mixed scalar types and keys that may collide when normalized."""
    type_draw = rng.random() if depth else 1
    if type_draw < 0.3:
        keys = rng.sample(["aB", "a b", "value", ""], rng.randrange(4))
        return {key: random_json(rng, depth - 1) for key in keys}
    if type_draw < 0.45:
        return [random_json(rng, depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice(
        [None, True, 7, 2.5, "7", "", "x,y", "false", "2009-06-01 00:00:00"]
    )


def scalar_count(value):
    if isinstance(value, dict | list):
        return sum(
            map(scalar_count, value.values() if isinstance(value, dict) else value)
        )
    return value is not None

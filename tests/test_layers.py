"""Published tables as typed layers, and the account of source rows."""

import pytest

from panelmart import schemas
from panelmart.operators.profile import account_for_rows, assert_accounted
from panelmart.operators.quality import ConstraintError
from panelmart.operators.reshape import build_measure_fact
from panelmart.operators.resolve import resolved_mapping
from panelmart.plans.rebuild import full_rebuild
from panelmart.plans.star import resolve
from tests import fixture_panel as fx


@pytest.fixture()
def layers(spark):
    """The declared layers under names of this test's own; their views are dropped afterwards."""
    own = {f"test_{layer}": tables for layer, tables in schemas.LAYERS.items()}
    yield own
    for layer in own:
        spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")


def test_accounts_cover_every_row_and_must_match_the_fact(spark):
    src = fx.sources(spark)
    res = resolve(src)
    accounts = account_for_rows(src.observations, res)
    by_fate = {(r.attribute_description, r.fate): r.n_rows for r in accounts.collect()}
    assert by_fate["Domestic Consumption", "excluded"] == 1 and by_fate["Arabica Production", "other attribute"] == 1
    assert sum(by_fate.values()) == src.observations.count()
    fact = build_measure_fact(src.observations, resolved_mapping(res))
    assert_accounted(accounts, fact)
    with pytest.raises(ConstraintError, match="Domestic Consumption"):
        assert_accounted(accounts, fact.where("iso3 != 'BRA'"))

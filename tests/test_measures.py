"""Tests for how filters and groupings propagate to measures, on a star schema small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from chubasco.dashboard.measures import Filter, Request, evaluate
from chubasco.dashboard.star import CHANNEL_NAME, Star
from chubasco.plans.star import IN_STORE, ONLINE
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows

WEDNESDAY = date(2024, 1, 3)
SUNDAY = date(2024, 2, 4)


@pytest.fixture
def star(spark) -> Star:
    fact_rows = [
        (1, WEDNESDAY, 1, 1, 10.0, 3),
        (1, SUNDAY, 2, 2, 30.0, 1),
        (2, SUNDAY, 1, 1, None, 5),
        (99, None, None, None, None, 2),
    ]
    key_schema = "tienda_id int, fecha_dia date, producto_id int, tipo_compra_id int"
    fact_schema = f"{key_schema}, precip_promedio double, fact_rows bigint"
    return Star(
        create_small_dataframe(spark, fact_rows, fact_schema),
        create_small_dataframe(
            spark,
            [(1, 7, 12), (2, None, 3), (3, 8, 20)],
            "tienda_id int, region_id int, empleados int",
        ),
        create_small_dataframe(
            spark,
            [(1, "Arepa"), (2, "Jugo")],
            "producto_id int, producto_nombre string",
        ),
        create_small_dataframe(
            spark,
            [(1, IN_STORE), (2, ONLINE)],
            f"tipo_compra_id int, {CHANNEL_NAME} string",
        ),
        create_small_dataframe(
            spark,
            [(1, 3, 4.0), (1, 1, 1.0)],
            "tienda_id int, ventas_reales bigint, ventas_predichas double",
        ),
    )


def test_means_are_weighted_by_sales(star):
    assert_rows(evaluate(star, Request(["sales", "mean_rainfall"])), [(11, 15.0)])


def test_channel_measure_overrides_channel_name_filter(star):
    filters = [Filter(CHANNEL_NAME, "=", ONLINE)]
    assert_rows(
        evaluate(star, Request(["sales", "in_store_sales"], [], filters)), [(1, 8)]
    )
    assert_rows(
        evaluate(star, Request(["sales", "in_store_sales"], ["region_id"], filters)),
        [(7, 1, 3), (None, 0, 5)],
    )
    assert_rows(
        evaluate(star, Request(["sales", "in_store_sales"], [CHANNEL_NAME], filters)),
        [(ONLINE, 1, 8)],
    )


def test_channel_measure_applies_all_other_filters(star):
    filters = [
        Filter("producto_nombre", "in", ["Arepa"]),
        Filter("fecha_dia", ">=", "2024-02-01"),
    ]
    assert_rows(
        evaluate(star, Request(["in_store_sales", "online_sales"], [], filters)),
        [(5, 0)],
    )
    assert_rows(
        evaluate(
            star, Request(["in_store_sales"], [], [Filter("tipo_compra_id", "=", 2)])
        ),
        [(0,)],
    )


def test_only_store_filters_propagate_to_predictions(star):
    measures = ["sales", "modelled_sales", "predicted_sales", "prediction_error_pct"]
    assert_rows(
        evaluate(star, Request(measures, [], [Filter("dia_semana", "=", 4)])),
        [(3, 4, 5.0, 25.0)],
    )
    assert_rows(
        evaluate(star, Request(measures, [], [Filter("empleados", "<", 10)])),
        [(5, 0, 0.0, 0.0)],
    )


def test_predictions_repeat_when_grouped_by_unrelated_dimension(star):
    assert_rows(
        evaluate(star, Request(["modelled_sales"], ["mes"])),
        [(1, 4), (2, 4), (None, 4)],
    )


def test_stores_without_sales_are_listed_on_request(star):
    request = Request(
        ["sales", "mean_rainfall"], ["region_id"], [Filter("empleados", ">=", 10)]
    )
    assert_rows(evaluate(star, request), [(7, 4, 15.0)])
    assert_rows(
        evaluate(star, replace(request, idle_stores=True)), [(7, 4, 15.0), (8, 0, None)]
    )


def test_filters_exclude_nulls(star):
    assert_rows(
        evaluate(star, Request(["sales"], [], [Filter("region_id", "!=", 8)])), [(4,)]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ([],),
        (["revenue"],),
        (["sales"], ["colour"]),
        (["sales"], [], [Filter("mes", "like", 1)]),
        (["sales"], ["mes"], [], True),
    ],
)
def test_invalid_requests_raise_value_error(arguments):
    with pytest.raises(ValueError):
        Request(*arguments)

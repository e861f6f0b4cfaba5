"""Test the privacy policy and verify that export layouts cannot bypass it."""

import logging
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from adloom.functions.columns import SchemaError
from adloom.operators.layout import ExportLayout, rename_columns, format_log_for_export
from adloom.operators.log_catalog import LogCatalog, audit_columns
from adloom.operators.privacy import DEFAULT_POLICY, apply_privacy_policy
from tests.support import make_dataframe, collect_sorted_rows

# All identifiers and addresses are synthetic.
VISITOR_ROW = {
    "request_time": datetime(2025, 8, 1, 3, 45),
    "country": "us",
    "region": "ny",
    "zipcode": "123456789",
    "device_id": "device",
    "uniq_imp_id": "user",
    "ip_address": "192.0.2.1",
    "ip_address_sha256": "hashed",
    "device_geo_lat": 1.5,
    "win_price": 7,
    "en_pl_margin": 3,
}


def visit(spark, **overrides):
    return make_dataframe(spark, "ad_log", [VISITOR_ROW | overrides])


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({}, ("device", "192.0.2.1", "12345")),
        ({"country": "ca", "zipcode": "K1A0B1"}, ("device", "192.0.2.1", "K1A")),
        ({"country": None}, (None, None, "123456789")),
        ({"network_id": 211}, (None, None, "12345")),
        ({"device_dnt": 1}, (None, None, "12345")),
        ({"device_dnt": 1, "has_s_ltconv": 1}, (None, "hashed", "12345")),
    ],
)
def test_masks_sensitive_columns(spark, changes, expected):
    assert collect_sorted_rows(
        apply_privacy_policy(visit(spark, **changes)),
        "device_id",
        "ip_address",
        "zipcode",
    ) == [expected]


def test_rules_match_full_names_case_insensitively_and_skip_missing_columns(spark):
    log_df = (
        visit(spark, device_dnt=1)
        .withColumnRenamed("device_id", "Device_ID")
        .drop("last_ip", "has_conv")
    )
    masked_df = apply_privacy_policy(log_df.withColumn("device_id_type", lit("kept")))
    assert collect_sorted_rows(
        masked_df, "Device_ID", "device_id_type", "en_pl_margin"
    ) == [(None, "kept", 3)]
    assert not {"margin", "win_price", "device_geo_lat"} & set(masked_df.columns)


def test_custom_policy_overrides_default(spark):
    policy = replace(
        DEFAULT_POLICY,
        allowed_countries=("br",),
        blocked_networks=(),
        never_shared=("page",),
    )
    masked_df = apply_privacy_policy(visit(spark, country="br", network_id=211), policy)
    assert collect_sorted_rows(masked_df, "device_id", "win_price") == [("device", 7)]
    assert "page" not in masked_df.columns


def test_missing_required_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="without device_dnt"):
        apply_privacy_policy(visit(spark, device_dnt=1).drop("device_dnt"))


def test_column_order_renames_and_expressions_cannot_bypass_masking(spark):
    layout = ExportLayout(
        ["cost", "device_id"],
        {"copy": "upper(device_id)", "country": "'us'"},
        renames={"device_id": "id"},
    )
    export_df = format_log_for_export(visit(spark, country=None), layout)
    assert export_df.columns == ["id", "cost", "copy", "country"]
    assert collect_sorted_rows(export_df) == [(None, 0.0, None, "us")]


def test_expressions_cannot_access_restricted_columns_or_other_tables(spark):
    log_df = visit(spark)
    log_df.createOrReplaceTempView("raw_log")
    with pytest.raises(Exception, match="win_price"):
        format_log_for_export(log_df, ExportLayout(["cost"], {"price": "win_price"}))
    with pytest.raises(ValueError, match="its own row"):
        format_log_for_export(
            log_df,
            ExportLayout(
                ["cost"], {"price": "1 + (SELECT max(win_price) FROM raw_log)"}
            ),
        )


def test_coordinate_export_drops_identifiers_and_converts_timezone_once(spark):
    columns = [
        "request_time",
        "request_hour",
        "device_geo_lat",
        "device_id",
        "uniq_imp_id",
        "ip_address_sha256",
    ]
    export_df = format_log_for_export(
        visit(spark),
        ExportLayout(columns, hourly=True, coordinates=True),
        zone="Asia/Kolkata",
    )
    assert collect_sorted_rows(export_df) == [
        (datetime(2025, 8, 1, 9), datetime(2025, 8, 1, 9), 1.5)
    ]


def test_renames_do_not_chain_and_warn_about_missing_columns(spark, caplog):
    df = make_dataframe(spark, {"a": "int", "b": "int"}, [(1, 2)])
    with caplog.at_level(logging.WARNING, "adloom"):
        assert rename_columns(df, {"a": "b", "b": "c", "shoe_size": "d"}).columns == [
            "b",
            "c",
        ]
    assert "shoe_size" in caplog.text
    with pytest.raises(ValueError, match="named b"):
        rename_columns(df, {"a": "B"})


@pytest.mark.parametrize(
    "sql",
    [
        "explode(array(1, 2))",
        "max(auction_id) OVER ()",
        "count(*)",
        "reflect('java.lang.System', 'getProperty', 'user.home')",
        "upper(JAVA_METHOD('java.lang.System', 'lineSeparator'))",
        "try_reflect('java.lang.System', 'lineSeparator')",
        "transform(array(1), n -> IDENTIFIER('ref' || 'lect')('java.lang.System', 'lineSeparator'))",
        "rand()",
        "current_user()",
        "now()",
        "'${env:HOME}'",
        "1 IN (SELECT 1)",
        "shard + 1",
        "to_json(struct(*))",
    ],
)
def test_rejects_expressions_that_are_not_row_local_or_use_undeclared_columns(
    spark, sql
):
    with pytest.raises(ValueError, match="its own row"):
        format_log_for_export(visit(spark), ExportLayout(["cost"], {"extra": sql}))


def test_exports_only_declared_columns_and_casts_only_declared_metrics(spark):
    log_df = visit(spark).withColumns(
        {"price_tier": lit("gold"), "score": lit("7"), "new_email": lit("secret")}
    )
    layout = ExportLayout(
        ["score", "price_tier", "new_email", "shard"], renames={"new_email": "contact"}
    )
    assert format_log_for_export(log_df, layout).columns == []
    catalog = LogCatalog(dimensions=("price_tier",), metrics=("score",))
    assert collect_sorted_rows(
        format_log_for_export(log_df, replace(layout, catalog=catalog))
    ) == [("gold", 7.0)]
    assert collect_sorted_rows(
        audit_columns(log_df, catalog).filter(
            "column_name IN ('new_email', 'price_tier')"
        )
    ) == [
        ("new_email", "undeclared", "unlisted", 1, 1, 0, 0),
        ("price_tier", "dimension", "open", 1, 0, 0, 1),
    ]

"""Privacy policy and PII masking rules applied to every event log extract."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from adloom.functions.columns import SchemaError, any_of, named
from adloom.functions.times import UTC, start_of_hour, to_local

_RESTRICTION_INPUTS = ("country", "network_id", "device_dnt")


@dataclass(frozen=True)
class PrivacyPolicy:
    """Rules for which data may be exported. Column names are matched in full, case-insensitively."""

    # Countries whose users' identifiers may be shared.
    allowed_countries: tuple[str, ...] = tuple(
        "in us pk ng bd de gb fr it ke es sa pe my au cl nl cz pt se ae ch lb sg no nz kw jm bn ca".split()
    )
    # Supply networks that forbid sharing.
    blocked_networks: tuple[int, ...] = (211,)
    # US regions whose users' coordinates may not be shared; unknown regions are also blocked.
    geo_blocked_us_regions: tuple[str, ...] = ("ct", "va", "")
    # Postal code prefix length to keep, by country.
    postal_code_lengths: Mapping[str, int] = field(
        default_factory=lambda: {"us": 5, "ca": 3}
    )

    # Column denylist: hardware IDs, auction pricing and customer contact data.
    never_shared: tuple[str, ...] = (
        "device_id_sha",
        "device_id_sha256",
        "device_id_md5",
        "device_ifa",
        "win_price",
        "win_price_prered",
        "bid_price",
        "bid_price_prered",
        "bid_reduction",
        "margin",
        "margin_adjusted",
        "conv_order_id",
        "email_recipient_address",
    )
    # Identifiers that are set to null on restricted rows.
    identifiers: tuple[str, ...] = (
        "device_id",
        "last_ip",
        "user_agent",
        "liveramp_id",
        "request_duid",
        "most_associated_duid",
        "most_associated_ip",
        "most_associated_duid_tier",
        "request_duid_hashed",
        "most_associated_duid_hashed",
        "most_associated_ip_hashed",
        "hashed_ip",
        "click_req_ip",
        "cookie_req_ip",
        "win_notice_ip",
    )
    # Pseudonymous user IDs. Like the *_sha256 columns, they are shared unmasked but never with coordinates.
    pseudonyms: tuple[str, ...] = (
        "uniq_imp_id",
        "request_user_id",
        "user_buyer_uid",
        "lrid",
        "lrid_hashed",
    )
    # Flags that mark a row as a conversion, which is shared with its hashed IP address.
    conversion_flags: tuple[str, ...] = (
        "has_conv",
        "has_secondary_conversion",
        "line_item_has_secondary_conversion_deduped",
        "advertiser_has_secondary_conversion_deduped",
        "has_ltconv",
        "has_s_ltconv",
    )
    postal_codes: tuple[str, ...] = ("zipcode", "full_zipcode")
    coordinates: tuple[str, ...] = ("device_geo_lat", "device_geo_long")

    def deciding_columns(self) -> list[str]:
        """Return the columns the rules depend on, which an extract must read even if it does not output them."""
        return [
            *_RESTRICTION_INPUTS,
            "region",
            "ip_address_sha256",
            *self.conversion_flags,
        ]

    def masks(self, name: str) -> bool:
        """Return whether a column is shared with some of its values nulled, hashed or truncated."""
        return name.lower() in map(
            str.lower, ("ip_address", *self.identifiers, *self.postal_codes)
        )

    def reasons(self) -> dict[str, Column]:
        """Return a non-null boolean condition for each reason a row can be restricted."""
        return {
            "country": ~any_of([col("country").isin(*self.allowed_countries)]),
            "network": any_of([col("network_id").isin(*self.blocked_networks)]),
            "dnt": col("device_dnt").eqNullSafe(1),
        }

    def is_restricted(self) -> Column:
        return any_of(self.reasons().values())

    def is_geo_restricted(self) -> Column:
        region = coalesce("region", lit(""))
        is_blocked_region = (col("country") == "us") & region.isin(
            *self.geo_blocked_us_regions
        )
        return any_of([self.is_restricted(), is_blocked_region])


DEFAULT_POLICY = PrivacyPolicy()


def _find_matching_columns(
    log: DataFrame, names: tuple[str, ...], needs: tuple[str, ...] = ()
) -> list[str]:
    """Return the log columns that match ``names``, ignoring case.

    Raise ``SchemaError`` if any match but a column in ``needs`` is missing, as the rule cannot be evaluated.
    """
    requested = {name.lower() for name in names}
    available = {name.lower(): name for name in log.columns}
    matched = [
        name for lower_name, name in available.items() if lower_name in requested
    ]
    missing = [name for name in needs if name not in available]
    if matched and missing:
        raise SchemaError(
            f"cannot protect {', '.join(matched)} without {', '.join(missing)}"
        )
    return matched


def drop_denied_columns(
    log: DataFrame, policy: PrivacyPolicy = DEFAULT_POLICY
) -> DataFrame:
    return log.drop(*_find_matching_columns(log, policy.never_shared))


def truncate_postal_code(
    log: DataFrame, policy: PrivacyPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Truncate postal codes in countries where a full code identifies only a few households."""
    truncated_cols = {}
    for name in _find_matching_columns(log, policy.postal_codes, needs=("country",)):
        country_prefixes = [
            when(col("country") == country, substring(named(name), 1, length))
            for country, length in policy.postal_code_lengths.items()
        ]
        truncated_cols[name] = coalesce(*country_prefixes, named(name))
    return log.withColumns(truncated_cols)


def coarsen_event_time(log: DataFrame, time_zone: Column | str = UTC) -> DataFrame:
    """Convert ``request_time`` from UTC to local time and truncate it to the hour."""
    return log.withColumn(
        "request_time", start_of_hour(to_local("request_time", time_zone))
    )


def mask_geo(
    log: DataFrame, policy: PrivacyPolicy = DEFAULT_POLICY, keep: bool = False
) -> DataFrame:
    """Drop coordinates or, if ``keep`` is true, retain them where allowed and drop all personal identifiers."""
    if not keep:
        return log.drop(*_find_matching_columns(log, policy.coordinates))
    coordinate_cols = _find_matching_columns(
        log, policy.coordinates, needs=(*_RESTRICTION_INPUTS, "region")
    )
    hashed_cols = tuple(
        name for name in log.columns if name.lower().endswith("_sha256")
    )
    pii_cols = _find_matching_columns(
        log, ("ip_address", *policy.identifiers, *policy.pseudonyms, *hashed_cols)
    )
    is_allowed = ~policy.is_geo_restricted()
    return log.withColumns(
        {name: when(is_allowed, named(name)) for name in coordinate_cols}
    ).drop(*pii_cols)


def mask_ip_address(
    log: DataFrame, policy: PrivacyPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Replace the IP address with its hash on all conversion rows, and with null on other restricted rows."""
    is_conversion = any_of(
        named(flag) == 1
        for flag in _find_matching_columns(log, policy.conversion_flags)
    )
    hashed_ip = (
        col("ip_address_sha256")
        if _find_matching_columns(log, ("ip_address_sha256",))
        else lit(None)
    )
    masked_ip = when(is_conversion, hashed_ip).when(
        ~policy.is_restricted(), col("ip_address")
    )
    return log.withColumns(
        dict.fromkeys(
            _find_matching_columns(log, ("ip_address",), _RESTRICTION_INPUTS), masked_ip
        )
    )


def mask_identifiers(
    log: DataFrame, policy: PrivacyPolicy = DEFAULT_POLICY
) -> DataFrame:
    is_allowed = ~policy.is_restricted()
    identifier_cols = _find_matching_columns(
        log, policy.identifiers, needs=_RESTRICTION_INPUTS
    )
    return log.withColumns(
        {name: when(is_allowed, named(name)) for name in identifier_cols}
    )


def apply_privacy_policy(
    log: DataFrame,
    policy: PrivacyPolicy = DEFAULT_POLICY,
    keep_coordinates: bool = False,
    hourly_in: Column | str | None = None,
) -> DataFrame:
    """Apply all privacy rules to the raw log. Call this before selecting, deriving or renaming columns.

    If ``hourly_in`` is set to a time zone, ``request_time`` is truncated to the local hour. The rules
    are plain projections, so column pruning removes the masking cost for columns an extract does not use.
    """
    for rule in (truncate_postal_code, mask_ip_address, mask_identifiers):
        log = rule(log, policy)
    log = drop_denied_columns(mask_geo(log, policy, keep=keep_coordinates), policy)
    return log if hourly_in is None else coarsen_event_time(log, hourly_in)

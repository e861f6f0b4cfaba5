"""Generators for small input tables with a high proportion of edge cases.

All values, including names, addresses and malformed text, are synthetic. They are sampled from
small pools, so nulls, ties, duplicates, hot keys and boundary values occur frequently.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from adloom.operators.privacy import DEFAULT_POLICY

NAN = float("nan")
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t\n",
    " padded ",
    "a,b",
    'say "hi"',
    "x|y",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "Ü😀",
    "ﬁ",
]
INVENTORY_TYPES = [None, "", "video", " video ", "Video", "display", "😀", "ﬁ"]
DEVICE_IDS = [None, "", " d1", *(f"d{n}" for n in range(60))]
CAMPAIGN_IDS = [None, "", " c1", "c1", "c1", "c1", *(f"c{n}" for n in range(2, 10))]
MALFORMED_DATE_STRINGS = [
    None,
    "",
    "n/a",
    "2025-02-30",
    "2025-8-1",
    " 2025-08-01",
    "2025-08-01\n",
    "2025-08-01T00",
    "0000-00-00",
]
TIME_ZONES = {
    "Chile": ["America/Santiago"],
    "India": ["Asia/Kolkata", None],
    "Nepal": ["Asia/Kathmandu"],
    "Far": ["Australia/Sydney", "Pacific/Kiritimati"],
    "Broken": ["America/Denver", "Mars/Olympus"],
    "Offset": ["+05:00"],
    "": ["Europe/Berlin"],
}
ACCOUNT_IDS = list(range(1, len(TIME_ZONES) + 4))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ad_log = _generate_ad_log(rng)
    opportunities = _generate_opportunities(rng)
    return {
        "ad_log": ad_log,
        "campaign_stats": _generate_campaign_stats(rng, ad_log),
        "ad_entities": _generate_ad_entities(rng),
        "identity_graph": _generate_identity_graph(rng),
        "partner_crosswalk": _draw(
            rng,
            60,
            person_id=[None, "", " p1", *(f"p{n}" for n in range(20))],
            partner_id=[*EDGE_CASE_STRINGS, "k1", "k2", "#k"],
        ),
        "marketing_events": _generate_marketing_events(rng),
        "dim_campaigns": _generate_dim_campaigns(rng),
        "daily_delivery": _generate_daily_delivery(rng),
        "crm_accounts": _draw(
            rng,
            12,
            account_id=[None, "a1", "a2", "a3"],
            account_name=EDGE_CASE_STRINGS,
            segment=[None, "\f", "SMB"],
            updated_at=[None, datetime(2025, 9, 6, 23, 59)],
        ),
        "opportunities": opportunities,
        "touchpoints": _generate_touchpoints(rng),
        "revenue_source": _draw(
            rng,
            50,
            opportunity_id=[
                None,
                "other",
                *(row["opportunity_id"] for row in opportunities),
            ],
            amount_source=[None, NAN, 0.0, -0.0, 99.0, 101.0, 101.01],
        ),
        "device_verifications": _generate_device_verifications(rng),
    }


def _draw(
    rng: random.Random, count: int, copies: float = 0.15, **pools: list
) -> list[dict]:
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]
    return rows + [dict(row) for row in rng.choices(rows, k=int(count * copies))]


def _generate_ad_log(rng: random.Random) -> list[dict]:
    days = [
        datetime(2025, 7, 29) + timedelta(n)
        for n in (0, 1, 2, 3, 8, 15, 21, 22, 33, 34, 38, 39, 40, 41, 42)
    ]
    hours = [0, 3, 4, 10, 18.25, 18.5, 22]
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(microseconds=1),
        timedelta(minutes=20),
    ]
    amounts = [None, 0, 50, 150, 250, 1_000_000, -30]
    codes = [None, "", "k1", "k2", "K1", "k3"]
    valid_timestamps = ["2025-08-01 10:00:00", "2025-09-07T00:30:00"]
    malformed_timestamps = [
        None,
        "",
        "2025-08-32 10:00:00",
        "2025-08-01 24:00:00",
        "2025-08-01 10:00",
        "2025-08-01 10:00:00\n",
    ]
    rows = _draw(
        rng,
        900,
        auction_id=[f"x{n}" for n in range(500)],
        request_time=[
            day + timedelta(hours=hour) + offset
            for day in days
            for hour in hours
            for offset in offsets
        ],
        shard=[0, 0, 0, 0, 0, 3],
        advertiser_id=[1] * 12 + ACCOUNT_IDS,
        sub_advertiser_id=[None, 1, 2],
        line_item_id=[None, 1, 1, 1, 1, 2, 3, 9],
        campaign_id=[None, 1, 1, 2, 3, 4, 5, -9],
        nativead_id=[None, 1, 2, 3, 9],
        network_id=[None, 1, 1, 2, 211],
        uniq_imp_id=[None, "", "u1 ", *["robot"] * 14, *(f"u{n}" for n in range(10))],
        request_duid_sha256=DEVICE_IDS[:30],
        most_associated_duid_sha256=[None] * 100 + DEVICE_IDS[:30],
        **dict.fromkeys(
            ["matched_cseg_and_rt", "dma", "conv_tracker_id", "deal_id"], codes
        ),
        supply_inventory_type=INVENTORY_TYPES,
        **dict.fromkeys(
            ["device_type", "page", "user_agent", "device_id", "last_ip"],
            EDGE_CASE_STRINGS,
        ),
        country=[None, "", "us", "us", "us", "US", " us", "ca", "de", "br"],
        region=[None, "", "ct", "va", "CT", "ny"],
        zipcode=[None, "", "12345-6789", "K1A 0B1", "😀é1234567"],
        device_dnt=[None, 0, 0, 1, 2],
        device_geo_lat=[None, NAN, 0.0, 12.5],
        device_geo_long=[None, -70.25],
        ip_address=[None, "192.0.2.1"],
        ip_address_sha256=[None, "hash1", "hash2"],
        has_won=[None, -1, 0, 1, 1, 1, 1, 1, 1, 3],
        has_click=[None, 0, 0, 0, 1, 2],
        **dict.fromkeys(DEFAULT_POLICY.conversion_flags, [None, 2, 1, *[0] * 10]),
        **dict.fromkeys(
            [
                "cost",
                "cost_usd",
                "campaign_conversion_revenue",
                "addon_cost",
                "win_price",
            ],
            amounts,
        ),
        total_time_on_site=[
            None,
            "",
            "12",
            "-0.5",
            "1e3",
            "12s",
            " 7",
            "7\n",
            "5.",
            ".5",
            "NaN",
            "٣",
        ],
        local_visit_timestamp=valid_timestamps * 12 + malformed_timestamps,
        email_event_timestamp=valid_timestamps + malformed_timestamps,
        stats_imp_time=[None, -1, 1_757_205_000_999_999, 1_757_205_000_000_000, 2**62],
        stats_click_time=[None, 2**62, -(2**63)],
    )
    # Chain device associations so that only one end can appear in the identity graph.
    for row, device_id, next_device_id in zip(rows, DEVICE_IDS[29:], DEVICE_IDS[30:]):
        row.update(
            request_duid_sha256=device_id, most_associated_duid_sha256=next_device_id
        )
    # Add an account that first appears after the initial runs of a recurring delivery.
    rows.append(
        {**rows[0], "advertiser_id": 99, "request_time": datetime(2025, 9, 6, 12)}
    )
    delays = [
        timedelta(hours=hours) for hours in (-1, 0, 0, 0, 0, 0, 1, 15, 24, 25, 72, 73)
    ]
    return [
        {
            **row,
            "received": row["request_time"]
            + rng.choice(delays)
            + rng.choice(offsets[:3]),
        }
        for row in rows
    ]


def _generate_campaign_stats(rng: random.Random, ad_log: list[dict]) -> list[dict]:
    return [
        {
            "user_id": rng.choice([row["advertiser_id"]] * 30 + [77]),
            "campaign_id": row["campaign_id"] or 0,
            "cached_hour": row["request_time"].replace(second=0, microsecond=0),
            "cost": rng.choice(
                [row["cost"]] * 12
                + [(row["cost"] or 0) + delta for delta in (50, 150, 5_000, 5_100)]
            ),
            "imp": row["has_won"],
            "click": row["has_click"],
            "conv": row["has_conv"],
            "ltc": row["has_ltconv"],
            "skan_conv": rng.choice([None, -1, 2, *[0] * 20]),
        }
        for row in ad_log
        if rng.random() < 0.95
    ]


def _generate_ad_entities(rng: random.Random) -> list[dict]:
    names = [*EDGE_CASE_STRINGS, "Alpha", "beta"]
    lookup_pools = {
        "code": [None, "", "k1", "k1", "k2", "k4"],
        "name": names,
        "display_name": [None, None, "", "Shown"],
    }
    rows_by_kind = {
        "account": [
            {"name": rng.choice(names), "zone_label": label}
            for label in [*TIME_ZONES, None, "Nowhere"]
        ],
        "time_zone": [
            {"code": label, "name": zone}
            for label, zones in TIME_ZONES.items()
            for zone in zones
        ],
        "campaign": _draw(
            rng,
            5,
            name=names,
            campaign_type=[None, "video", "video", "ctv", "Video"],
            user_id=[1, 1, 1, 2, 404],
            sub_advertiser_id=[1, 2],
            line_item_id=[None, 1, 1, 2, 2],
        ),
        "campaign_creative": _draw(
            rng, 20, campaign_id=[None, 1, 2, 3, 4, 5], native_ad_id=[None, 1, 2, 3, 9]
        ),
        **{
            kind: _draw(rng, 3, name=names, user_id=[1, 2])
            for kind in ("sub_advertiser", "line_item")
        },
        **{kind: _draw(rng, 3, name=names) for kind in ("creative", "network")},
        **{
            kind: _draw(rng, 6, **lookup_pools)
            for kind in ("rt_segment", "market", "tracker", "deal")
        },
        "custom_segment": [
            {"code": "k2"},
            *_draw(rng, 2, **{**lookup_pools, "code": ["k3"]}),
        ],
        "own_deal": [{"code": "k1"}, {"code": "k1"}, {"code": "k3"}, {"code": ""}],
    }
    return [
        {"entity_id": n, "kind": kind, **row}
        for kind, rows in rows_by_kind.items()
        for n, row in enumerate(rows, 1)
    ]


def _generate_identity_graph(rng: random.Random) -> list[dict]:
    ids = [*DEVICE_IDS[:12], "d2 ", "\td3", "p1", *(f"e{n}" for n in range(40))]
    entries = [
        None,
        *(
            {"id": device, "link_type": link_type}
            for device in ids
            for link_type in (None, "login")
        ),
    ]
    rows = []
    for snapshot in ((2024, 12, 31, 23), (2025, 9, 8, 9), (2025, 9, 8, 10)):
        device_lists = [
            None,
            *(rng.choices(entries, k=rng.randrange(4)) for _ in range(40)),
        ]
        people = _draw(
            rng,
            45,
            person_id=[None, "", " ", " p1 ", *(f"p{n}" for n in range(25))],
            devices=device_lists,
        )
        shared_devices = [
            [{"id": device} for device in devices]
            for devices in (("d0", "d1"), ("d1",), ("d5", "d26"))
        ]
        people += _draw(
            rng, 6, person_id=["p2", "p3", "P3", "😀", "ﬁ"], devices=shared_devices
        )
        rows += [
            row
            | dict(zip(("snap_year", "snap_month", "snap_day", "snap_hour"), snapshot))
            for row in people
        ]
    return rows


def _generate_marketing_events(rng: random.Random) -> list[dict]:
    days = [
        datetime(2025, 5, 1) + timedelta(n)
        for n in (0, 1, 6, 11, 21, 31, 60, 61, 66, 71, 120, 121, 126, 129)
    ]
    offsets = [
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(microseconds=1),
        timedelta(minutes=90),
    ]
    flag_values = [None, None, None, False, True]
    events = _draw(
        rng,
        600,
        copies=0,
        anonymous_user_id=[
            None,
            None,
            "",
            *["robot"] * 25,
            *(f"u{n}" for n in range(50)),
        ],
        campaign_id=[*CAMPAIGN_IDS, "rare"],
        creative_id=[None, "r1", "r2", "r3"],
        conversion_tracker_id=[None, "t1"],
        conversion_event_id=[None, "v1", "v2"],
        order_id=[None, None, "", "v1"],
        event_at=[None, *(day + offset for day in days for offset in offsets)],
        loaded_at=[datetime(2025, 8, 31, 23, 59, 59)] * 4 + [datetime(2025, 9, 1)],
        event_type=[
            None,
            "",
            "impression",
            " Impression ",
            "CLICK",
            "click\t",
            "conversion",
            "visit",
        ],
        **dict.fromkeys(
            ["supply_inventory_type", "device_type", "city"], INVENTORY_TYPES
        ),
        cost_micros=[None, NAN, 0.1, 2_500.0, -10.0],
        conversion_value=[None, NAN, 0.0, 10.1, 99.99, -5.0],
        conversion_count_type=[None, "", "once", " ONCE ", "multiple"],
        **dict.fromkeys(["has_impression", "has_click", "has_conversion"], flag_values),
        is_test_event=[None, True, *[False] * 10],
    )
    events = [{"event_id": f"e{n}", **event} for n, event in enumerate(events)]
    # Add a campaign whose only touchpoint occurs after the user's only conversion.
    for n, (event_type, campaign_id) in enumerate(
        [("conversion", "c1"), ("click", "too late")]
    ):
        fields = {
            "event_type": event_type,
            "campaign_id": campaign_id,
            "event_at": days[n],
            "loaded_at": days[n],
        }
        events.append(
            {"event_id": f"late{n}", "anonymous_user_id": "latecomer", **fields}
        )
    return events + rng.choices(events, k=100)


def _generate_dim_campaigns(rng: random.Random) -> list[dict]:
    dates = [
        None,
        *(date(2025, 8, day) for day in (20, 28, 29, 30)),
        date(2025, 9, 4),
        date(2025, 9, 30),
    ]
    rows = _draw(
        rng,
        9,
        copies=0,
        **dict.fromkeys(
            ["campaign_name", "channel", "campaign_type", "status"],
            EDGE_CASE_STRINGS[:6],
        ),
        account_id=[None, "a1", " a1 ", "a2"],
        primary_goal=[None, " No Goal ", "", "Reach", "Reach", "Reach"],
        primary_goal_amount=[None, NAN, 5.0],
        budget_amount=[None, NAN, 0.0, 100.0, 500.0, 500.0, -10.0],
        start_date=dates[:4] + dates[1:6],
        end_date=dates + dates[4:],
        is_deleted=[None, True, False, False, False, False],
    )
    return [{"campaign_id": f"c{n}", **row} for n, row in enumerate(rows)]


def _generate_daily_delivery(rng: random.Random) -> list[dict]:
    return _draw(
        rng,
        200,
        activity_date=[None, *(date(2025, 8, 27) + timedelta(n) for n in range(15))],
        campaign_id=CAMPAIGN_IDS,
        line_item_id=[None, "", "l1", "l2"],
        supply_inventory_type=INVENTORY_TYPES,
        device_type=INVENTORY_TYPES,
        impressions=[None, 0, 10, 10, 100, -10],
        clicks=[None, 0, 3, 4],
        conversions=[None, 0, 0, 0, 1],
        reach_count=[None, 0, 7],
        media_cost=[None, NAN, 0.0, 0.1, 0.2, -0.3, 25.0],
    )


def _generate_opportunities(rng: random.Random) -> list[dict]:
    return _draw(
        rng,
        70,
        opportunity_id=[None, "", *(f"o{n}" for n in range(40))],
        account_id=[None, "a1", "a1", "a1", "a1", "a9"],
        stage_name=[
            None,
            "",
            "Closed Won",
            "Closed Won",
            "Closed Won ",
            "Closed Lost",
            "Discovery",
        ],
        created_at=[*MALFORMED_DATE_STRINGS, "2025-01-01", "2024-02-29"],
        close_date=[
            *MALFORMED_DATE_STRINGS,
            *["2025-05-20", "2025-08-01", "2025-08-20"] * 3,
        ],
        amount=[None, NAN, 0.0, 100.0, 100.0, 333.33, -50.0],
        updated_at=[
            None,
            datetime(2025, 9, 5),
            datetime(2025, 9, 5),
            datetime(2025, 9, 7),
        ],
    )


def _generate_touchpoints(rng: random.Random) -> list[dict]:
    rows = _draw(
        rng,
        300,
        copies=0,
        opportunity_id=[
            None,
            "",
            "other",
            *["o1", "o2", "o3"] * 8,
            *(f"o{n}" for n in range(35)),
        ],
        account_id=[None, "a2", *["a1"] * 8],
        campaign_id=[None, "m1"],
        campaign_type=[None, "", "Unknown", "Demo", "Demo", "Guide"],
        channel=[None, "", "win", "start", "Search", "Search", "Social"],
        touch_date=[
            *MALFORMED_DATE_STRINGS,
            *["2025-05-20", "2025-07-31", "2025-08-01", "2025-08-02", "2025-12-01"] * 5,
        ],
    )
    return [{"touchpoint_id": f"t{n}", **row} for n, row in enumerate(rows)]


def _generate_device_verifications(rng: random.Random) -> list[dict]:
    person_ids = [None, "", " p1 ", "P2", *(f"p{n}" for n in range(20))]
    timestamps = [datetime(2025, 8, n) for n in (1, 2)]
    rows = _draw(
        rng,
        150,
        device_id=[*DEVICE_IDS, *(f"e{n}" for n in range(40))],
        person_id=person_ids,
        verified_at=timestamps,
    )
    return [row | {"verification_id": n} for n, row in enumerate(rows)]

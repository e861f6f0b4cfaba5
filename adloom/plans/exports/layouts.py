"""Default export layouts, used unless a request specifies its own."""

from adloom.operators.layout import ExportLayout

STANDARD = ExportLayout(
    columns="""
        auction_id request_time request_date request_hour advertiser_id campaign_id nativead_id
        matched_cseg_and_rt dma conv_tracker_id network_id deal_id page zipcode ip_address user_agent
        has_won has_click has_conv cost campaign_conversion_revenue addon_cost
    """.split(),
    omit="matched_cseg_and_rt dma conv_tracker_id network_id account_id campaign_group_id creative_id".split(),
)

COMPACT = ExportLayout(
    columns="auction_id request_time advertiser_id campaign_id zipcode ip_address has_won has_click cost".split(),
    names=False,
)

# For an agency that refers to line items as campaigns. Includes one non-exportable and one unknown column.
AGENCY = ExportLayout(
    columns="cost auction_id win_price line_item_id shoe_size campaign_id total_time_on_site user_agent".split(),
    custom_columns={
        "agent_status": "CASE WHEN user_agent IS NULL THEN 'hidden' ELSE 'shared' END"
    },
    renames={
        "line_item_id": "campaign_id",
        "campaign_id": "ad_group_id",
        "user_agent": "browser",
        "cost": "total_cost",
        "shoe_size": "size",
    },
)

WAREHOUSE = ExportLayout(columns="""
        auction_id advertiser_id request_time local_visit_timestamp email_event_timestamp
        stats_imp_time stats_click_time total_time_on_site cost
    """.split())

TEXT_TABLE = ExportLayout(columns="""
        auction_id request_time advertiser_id campaign_id nativead_id network_id device_type page has_won cost
    """.split())

GEO = ExportLayout(
    columns="""
        auction_id request_time advertiser_id campaign_id country region zipcode device_geo_lat device_geo_long
    """.split(),
    hourly=True,
    coordinates=True,
)

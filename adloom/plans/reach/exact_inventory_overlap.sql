-- The true combined and shared audience of each two inventory types, which the sketches estimate.
WITH audiences AS (
    SELECT advertiser_id, supply_inventory_type AS inventory, list(DISTINCT uniq_imp_id) AS users
    FROM ad_log WHERE has_won > 0 AND uniq_imp_id IS NOT NULL AND supply_inventory_type <> '' GROUP BY ALL
)
SELECT advertiser_id, a.inventory AS inventory_a, b.inventory AS inventory_b,
       len(list_distinct(a.users || b.users)) AS combined_reach, len(list_intersect(a.users, b.users)) AS shared_users
FROM audiences a JOIN audiences b USING (advertiser_id) WHERE a.inventory < b.inventory

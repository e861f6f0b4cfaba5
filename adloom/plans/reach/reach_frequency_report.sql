-- Users with at least 1 to 50 impressions per line item and window.
-- uses: window_users
SELECT advertiser_id, u.line_item_id AS cg_id, name AS cg_name, window_label, count(*) AS reach,
       avg(imps) AS avg_imp_per_user, sum(imps)::BIGINT AS impressions,
       count(*) FILTER (imps >= 1) AS reach_1_plus, count(*) FILTER (imps >= 2) AS reach_2_plus,
       count(*) FILTER (imps >= 3) AS reach_3_plus, count(*) FILTER (imps >= 4) AS reach_4_plus,
       count(*) FILTER (imps >= 5) AS reach_5_plus, count(*) FILTER (imps >= 6) AS reach_6_plus,
       count(*) FILTER (imps >= 7) AS reach_7_plus, count(*) FILTER (imps >= 8) AS reach_8_plus,
       count(*) FILTER (imps >= 9) AS reach_9_plus, count(*) FILTER (imps >= 10) AS reach_10_plus,
       count(*) FILTER (imps >= 11) AS reach_11_plus, count(*) FILTER (imps >= 12) AS reach_12_plus,
       count(*) FILTER (imps >= 13) AS reach_13_plus, count(*) FILTER (imps >= 14) AS reach_14_plus,
       count(*) FILTER (imps >= 15) AS reach_15_plus, count(*) FILTER (imps >= 16) AS reach_16_plus,
       count(*) FILTER (imps >= 17) AS reach_17_plus, count(*) FILTER (imps >= 18) AS reach_18_plus,
       count(*) FILTER (imps >= 19) AS reach_19_plus, count(*) FILTER (imps >= 20) AS reach_20_plus,
       count(*) FILTER (imps >= 21) AS reach_21_plus, count(*) FILTER (imps >= 22) AS reach_22_plus,
       count(*) FILTER (imps >= 23) AS reach_23_plus, count(*) FILTER (imps >= 24) AS reach_24_plus,
       count(*) FILTER (imps >= 25) AS reach_25_plus, count(*) FILTER (imps >= 26) AS reach_26_plus,
       count(*) FILTER (imps >= 27) AS reach_27_plus, count(*) FILTER (imps >= 28) AS reach_28_plus,
       count(*) FILTER (imps >= 29) AS reach_29_plus, count(*) FILTER (imps >= 30) AS reach_30_plus,
       count(*) FILTER (imps >= 31) AS reach_31_plus, count(*) FILTER (imps >= 32) AS reach_32_plus,
       count(*) FILTER (imps >= 33) AS reach_33_plus, count(*) FILTER (imps >= 34) AS reach_34_plus,
       count(*) FILTER (imps >= 35) AS reach_35_plus, count(*) FILTER (imps >= 36) AS reach_36_plus,
       count(*) FILTER (imps >= 37) AS reach_37_plus, count(*) FILTER (imps >= 38) AS reach_38_plus,
       count(*) FILTER (imps >= 39) AS reach_39_plus, count(*) FILTER (imps >= 40) AS reach_40_plus,
       count(*) FILTER (imps >= 41) AS reach_41_plus, count(*) FILTER (imps >= 42) AS reach_42_plus,
       count(*) FILTER (imps >= 43) AS reach_43_plus, count(*) FILTER (imps >= 44) AS reach_44_plus,
       count(*) FILTER (imps >= 45) AS reach_45_plus, count(*) FILTER (imps >= 46) AS reach_46_plus,
       count(*) FILTER (imps >= 47) AS reach_47_plus, count(*) FILTER (imps >= 48) AS reach_48_plus,
       count(*) FILTER (imps >= 49) AS reach_49_plus, count(*) FILTER (imps >= 50) AS reach_50_plus
FROM window_users u
LEFT JOIN ad_entities ON kind = 'line_item' AND entity_id = u.line_item_id AND user_id = advertiser_id
GROUP BY ALL

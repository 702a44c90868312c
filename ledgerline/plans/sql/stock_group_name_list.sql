-- Bracket-quoted, comma-separated group names, sorted ignoring case then by code point.
SELECT string_agg('[' || replace(stock_group_name, ']', ']]') || ']', ', ' ORDER BY lower(stock_group_name), stock_group_name) AS group_list
FROM (SELECT DISTINCT stock_group_name FROM stock_item_groups WHERE stock_group_name IS NOT NULL)

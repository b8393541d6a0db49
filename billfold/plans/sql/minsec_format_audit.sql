WITH long AS (
SELECT 'outbound_usage' AS extract, 'switched_minsec' AS column_name, switched_minsec AS value FROM outbound_usage
UNION ALL
SELECT 'outbound_usage' AS extract, 'dedicated_minsec' AS column_name, dedicated_minsec AS value FROM outbound_usage
UNION ALL
SELECT 'outbound_usage' AS extract, 'intl_minsec' AS column_name, intl_minsec AS value FROM outbound_usage
UNION ALL
SELECT 'inbound_usage' AS extract, 'switched_minsec' AS column_name, switched_minsec AS value FROM inbound_usage
UNION ALL
SELECT 'inbound_usage' AS extract, 'dedicated_minsec' AS column_name, dedicated_minsec AS value FROM inbound_usage
UNION ALL
SELECT 'inbound_usage' AS extract, 'intl_minsec' AS column_name, intl_minsec AS value FROM inbound_usage
UNION ALL
SELECT 'directory_usage' AS extract, 'assist_minsec' AS column_name, assist_minsec AS value FROM directory_usage
UNION ALL
SELECT 'calling_card_usage' AS extract, 'domestic_minsec' AS column_name, domestic_minsec AS value FROM calling_card_usage
UNION ALL
SELECT 'calling_card_usage' AS extract, 'intl_minsec' AS column_name, intl_minsec AS value FROM calling_card_usage
UNION ALL
SELECT 'calling_card_usage' AS extract, 'assist_minsec' AS column_name, assist_minsec AS value FROM calling_card_usage
UNION ALL
SELECT 'ring_to_usage' AS extract, 'switched_minsec' AS column_name, switched_minsec AS value FROM ring_to_usage
UNION ALL
SELECT 'ring_to_usage' AS extract, 'dedicated_minsec' AS column_name, dedicated_minsec AS value FROM ring_to_usage
UNION ALL
SELECT 'ring_to_usage' AS extract, 'intl_minsec' AS column_name, intl_minsec AS value FROM ring_to_usage
)
SELECT extract, column_name, value, count(*) AS rows FROM long
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[0-9]+:[0-5][0-9]')
GROUP BY extract, column_name, value

WITH stacked AS (
SELECT 'outbound_usage' AS extract, invoice_id, switched_calls AS g1_calls, switched_minsec AS g1_minsec, switched_charges AS g1_charges, dedicated_calls AS g2_calls, dedicated_minsec AS g2_minsec, dedicated_charges AS g2_charges, intl_calls AS g3_calls, intl_minsec AS g3_minsec, intl_charges AS g3_charges, src_file, src_line FROM outbound_usage
UNION ALL
SELECT 'inbound_usage' AS extract, invoice_id, switched_calls AS g1_calls, switched_minsec AS g1_minsec, switched_charges AS g1_charges, dedicated_calls AS g2_calls, dedicated_minsec AS g2_minsec, dedicated_charges AS g2_charges, intl_calls AS g3_calls, intl_minsec AS g3_minsec, intl_charges AS g3_charges, src_file, src_line FROM inbound_usage
UNION ALL
SELECT 'directory_usage' AS extract, invoice_id, assist_calls AS g1_calls, assist_minsec AS g1_minsec, assist_charges AS g1_charges, CAST(NULL AS INTEGER) AS g2_calls, CAST(NULL AS VARCHAR) AS g2_minsec, CAST(NULL AS DOUBLE) AS g2_charges, CAST(NULL AS INTEGER) AS g3_calls, CAST(NULL AS VARCHAR) AS g3_minsec, CAST(NULL AS DOUBLE) AS g3_charges, src_file, src_line FROM directory_usage
UNION ALL
SELECT 'calling_card_usage' AS extract, invoice_id, domestic_calls AS g1_calls, domestic_minsec AS g1_minsec, domestic_charges AS g1_charges, intl_calls AS g2_calls, intl_minsec AS g2_minsec, intl_charges AS g2_charges, assist_calls AS g3_calls, assist_minsec AS g3_minsec, assist_charges AS g3_charges, src_file, src_line FROM calling_card_usage
UNION ALL
SELECT 'ring_to_usage' AS extract, invoice_id, switched_calls AS g1_calls, switched_minsec AS g1_minsec, switched_charges AS g1_charges, dedicated_calls AS g2_calls, dedicated_minsec AS g2_minsec, dedicated_charges AS g2_charges, intl_calls AS g3_calls, intl_minsec AS g3_minsec, intl_charges AS g3_charges, src_file, src_line FROM ring_to_usage
), last AS (
  SELECT extract, invoice_id, count(*) AS rows,
    first({'g1_calls': g1_calls, 'g1_minsec': g1_minsec, 'g1_charges': g1_charges, 'g2_calls': g2_calls, 'g2_minsec': g2_minsec, 'g2_charges': g2_charges, 'g3_calls': g3_calls, 'g3_minsec': g3_minsec, 'g3_charges': g3_charges, 'src_file': src_file, 'src_line': src_line} ORDER BY src_file DESC, src_line DESC) AS r
  FROM stacked WHERE invoice_id IS NOT NULL GROUP BY extract, invoice_id
)
SELECT extract, invoice_id, r.g1_calls AS g1_calls, r.g1_minsec AS g1_minsec, r.g1_charges AS g1_charges, r.g2_calls AS g2_calls, r.g2_minsec AS g2_minsec, r.g2_charges AS g2_charges, r.g3_calls AS g3_calls, r.g3_minsec AS g3_minsec, r.g3_charges AS g3_charges, r.src_file AS src_file, r.src_line AS src_line, rows FROM last

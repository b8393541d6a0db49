WITH last_outbound AS (
  SELECT invoice_id, first({'g1_calls': switched_calls, 'g1_minsec': switched_minsec, 'g1_charges': switched_charges, 'g2_calls': dedicated_calls, 'g2_minsec': dedicated_minsec, 'g2_charges': dedicated_charges, 'g3_calls': intl_calls, 'g3_minsec': intl_minsec, 'g3_charges': intl_charges} ORDER BY src_file DESC, src_line DESC) AS r FROM outbound_usage WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
last_inbound AS (
  SELECT invoice_id, first({'g1_calls': switched_calls, 'g1_minsec': switched_minsec, 'g1_charges': switched_charges, 'g2_calls': dedicated_calls, 'g2_minsec': dedicated_minsec, 'g2_charges': dedicated_charges, 'g3_calls': intl_calls, 'g3_minsec': intl_minsec, 'g3_charges': intl_charges} ORDER BY src_file DESC, src_line DESC) AS r FROM inbound_usage WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
last_directoryassistance AS (
  SELECT invoice_id, first({'g1_calls': assist_calls, 'g1_minsec': assist_minsec, 'g1_charges': assist_charges} ORDER BY src_file DESC, src_line DESC) AS r FROM directory_usage WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
last_callingcard AS (
  SELECT invoice_id, first({'g1_calls': domestic_calls, 'g1_minsec': domestic_minsec, 'g1_charges': domestic_charges, 'g2_calls': intl_calls, 'g2_minsec': intl_minsec, 'g2_charges': intl_charges, 'g3_calls': assist_calls, 'g3_minsec': assist_minsec, 'g3_charges': assist_charges} ORDER BY src_file DESC, src_line DESC) AS r FROM calling_card_usage WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
last_ringto AS (
  SELECT invoice_id, first({'g1_calls': switched_calls, 'g1_minsec': switched_minsec, 'g1_charges': switched_charges, 'g2_calls': dedicated_calls, 'g2_minsec': dedicated_minsec, 'g2_charges': dedicated_charges, 'g3_calls': intl_calls, 'g3_minsec': intl_minsec, 'g3_charges': intl_charges} ORDER BY src_file DESC, src_line DESC) AS r FROM ring_to_usage WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
details AS (
SELECT 2 AS section_no, 1 AS row_no, 'Domestic Switched' AS Description, l.r.g1_calls AS Calls, l.r.g1_charges AS Charges FROM last_outbound l
UNION ALL
SELECT 2 AS section_no, 2 AS row_no, 'Domestic Dedicated' AS Description, l.r.g2_calls AS Calls, l.r.g2_charges AS Charges FROM last_outbound l
UNION ALL
SELECT 2 AS section_no, 3 AS row_no, 'International(including Canada & Mexico' AS Description, l.r.g3_calls AS Calls, l.r.g3_charges AS Charges FROM last_outbound l
UNION ALL
SELECT 3 AS section_no, 1 AS row_no, 'Domestic Switched' AS Description, l.r.g1_calls AS Calls, l.r.g1_charges AS Charges FROM last_inbound l
UNION ALL
SELECT 3 AS section_no, 2 AS row_no, 'Domestic Dedicated' AS Description, l.r.g2_calls AS Calls, l.r.g2_charges AS Charges FROM last_inbound l
UNION ALL
SELECT 3 AS section_no, 3 AS row_no, 'International(including Canada & Mexico' AS Description, l.r.g3_calls AS Calls, l.r.g3_charges AS Charges FROM last_inbound l
UNION ALL
SELECT 4 AS section_no, 1 AS row_no, 'Directory Assistance' AS Description, l.r.g1_calls AS Calls, l.r.g1_charges AS Charges FROM last_directoryassistance l
UNION ALL
SELECT 5 AS section_no, 1 AS row_no, 'Domestic' AS Description, l.r.g1_calls AS Calls, l.r.g1_charges AS Charges FROM last_callingcard l
UNION ALL
SELECT 5 AS section_no, 2 AS row_no, 'International(including Canada & Mexico)' AS Description, l.r.g2_calls AS Calls, l.r.g2_charges AS Charges FROM last_callingcard l
UNION ALL
SELECT 5 AS section_no, 3 AS row_no, 'Directory Assistance' AS Description, l.r.g3_calls AS Calls, l.r.g3_charges AS Charges FROM last_callingcard l
UNION ALL
SELECT 6 AS section_no, 1 AS row_no, 'Domestic Switched' AS Description, l.r.g1_calls AS Calls, l.r.g1_charges AS Charges FROM last_ringto l
UNION ALL
SELECT 6 AS section_no, 2 AS row_no, 'Domestic Dedicated' AS Description, l.r.g2_calls AS Calls, l.r.g2_charges AS Charges FROM last_ringto l
UNION ALL
SELECT 6 AS section_no, 3 AS row_no, 'International(including Canada & Mexico' AS Description, l.r.g3_calls AS Calls, l.r.g3_charges AS Charges FROM last_ringto l
)
SELECT section_no, row_no, Description, count(*) AS invoices, CAST(coalesce(sum(Calls), 0) AS BIGINT) AS calls,
  coalesce(sum(Charges), 0.0) AS charges, count(*) FILTER (WHERE Charges IS NULL) AS null_charges
FROM details GROUP BY section_no, row_no, Description

SELECT 'outbound_usage' AS extract, invoice_id, src_file, src_line, 1 AS bucket_no, 'Domestic Switched' AS Description, switched_calls AS Calls, switched_minsec AS MinSec, switched_charges AS Charges FROM outbound_usage
UNION ALL
SELECT 'outbound_usage' AS extract, invoice_id, src_file, src_line, 2 AS bucket_no, 'Domestic Dedicated' AS Description, dedicated_calls AS Calls, dedicated_minsec AS MinSec, dedicated_charges AS Charges FROM outbound_usage
UNION ALL
SELECT 'outbound_usage' AS extract, invoice_id, src_file, src_line, 3 AS bucket_no, 'International(including Canada & Mexico' AS Description, intl_calls AS Calls, intl_minsec AS MinSec, intl_charges AS Charges FROM outbound_usage
UNION ALL
SELECT 'inbound_usage' AS extract, invoice_id, src_file, src_line, 1 AS bucket_no, 'Domestic Switched' AS Description, switched_calls AS Calls, switched_minsec AS MinSec, switched_charges AS Charges FROM inbound_usage
UNION ALL
SELECT 'inbound_usage' AS extract, invoice_id, src_file, src_line, 2 AS bucket_no, 'Domestic Dedicated' AS Description, dedicated_calls AS Calls, dedicated_minsec AS MinSec, dedicated_charges AS Charges FROM inbound_usage
UNION ALL
SELECT 'inbound_usage' AS extract, invoice_id, src_file, src_line, 3 AS bucket_no, 'International(including Canada & Mexico' AS Description, intl_calls AS Calls, intl_minsec AS MinSec, intl_charges AS Charges FROM inbound_usage
UNION ALL
SELECT 'directory_usage' AS extract, invoice_id, src_file, src_line, 1 AS bucket_no, 'Directory Assistance' AS Description, assist_calls AS Calls, assist_minsec AS MinSec, assist_charges AS Charges FROM directory_usage
UNION ALL
SELECT 'calling_card_usage' AS extract, invoice_id, src_file, src_line, 1 AS bucket_no, 'Domestic' AS Description, domestic_calls AS Calls, domestic_minsec AS MinSec, domestic_charges AS Charges FROM calling_card_usage
UNION ALL
SELECT 'calling_card_usage' AS extract, invoice_id, src_file, src_line, 2 AS bucket_no, 'International(including Canada & Mexico)' AS Description, intl_calls AS Calls, intl_minsec AS MinSec, intl_charges AS Charges FROM calling_card_usage
UNION ALL
SELECT 'calling_card_usage' AS extract, invoice_id, src_file, src_line, 3 AS bucket_no, 'Directory Assistance' AS Description, assist_calls AS Calls, assist_minsec AS MinSec, assist_charges AS Charges FROM calling_card_usage
UNION ALL
SELECT 'ring_to_usage' AS extract, invoice_id, src_file, src_line, 1 AS bucket_no, 'Domestic Switched' AS Description, switched_calls AS Calls, switched_minsec AS MinSec, switched_charges AS Charges FROM ring_to_usage
UNION ALL
SELECT 'ring_to_usage' AS extract, invoice_id, src_file, src_line, 2 AS bucket_no, 'Domestic Dedicated' AS Description, dedicated_calls AS Calls, dedicated_minsec AS MinSec, dedicated_charges AS Charges FROM ring_to_usage
UNION ALL
SELECT 'ring_to_usage' AS extract, invoice_id, src_file, src_line, 3 AS bucket_no, 'International(including Canada & Mexico' AS Description, intl_calls AS Calls, intl_minsec AS MinSec, intl_charges AS Charges FROM ring_to_usage

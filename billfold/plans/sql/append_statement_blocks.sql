WITH lines AS (
WITH invoices AS (SELECT CAST(NULL AS VARCHAR) AS invoice_id),
firsts AS (
  SELECT CAST(NULL AS VARCHAR) AS invoice_id, count(*) AS stats_rows,
    first(InvoiceNumber ORDER BY src_file, src_line) FILTER (WHERE InvoiceNumber IS NOT NULL) AS InvoiceNumber,
    first(CurrentGrossCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentGrossCharges IS NOT NULL) AS CurrentGrossCharges,
    first(DiscountsPromotionsFees ORDER BY src_file, src_line) FILTER (WHERE DiscountsPromotionsFees IS NOT NULL) AS DiscountsPromotionsFees,
    first(Taxes ORDER BY src_file, src_line) FILTER (WHERE Taxes IS NOT NULL) AS Taxes,
    first(CurrentNetCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentNetCharges IS NOT NULL) AS CurrentNetCharges,
    first(PreviousBalance ORDER BY src_file, src_line) FILTER (WHERE PreviousBalance IS NOT NULL) AS PreviousBalance,
    first(PaymentsReceived ORDER BY src_file, src_line) FILTER (WHERE PaymentsReceived IS NOT NULL) AS PaymentsReceived,
    first(Adjustments ORDER BY src_file, src_line) FILTER (WHERE Adjustments IS NOT NULL) AS Adjustments,
    first(TotalBalance ORDER BY src_file, src_line) FILTER (WHERE TotalBalance IS NOT NULL) AS TotalBalance
  FROM invoice_stats WHERE true 
),
last_outbound AS (
  SELECT CAST(NULL AS VARCHAR) AS invoice_id, count(*) AS n, first({'g1_calls': switched_calls, 'g1_minsec': switched_minsec, 'g1_charges': switched_charges, 'g2_calls': dedicated_calls, 'g2_minsec': dedicated_minsec, 'g2_charges': dedicated_charges, 'g3_calls': intl_calls, 'g3_minsec': intl_minsec, 'g3_charges': intl_charges} ORDER BY src_file DESC, src_line DESC) AS r
  FROM outbound_usage HAVING count(*) > 0
),
last_inbound AS (
  SELECT CAST(NULL AS VARCHAR) AS invoice_id, count(*) AS n, first({'g1_calls': switched_calls, 'g1_minsec': switched_minsec, 'g1_charges': switched_charges, 'g2_calls': dedicated_calls, 'g2_minsec': dedicated_minsec, 'g2_charges': dedicated_charges, 'g3_calls': intl_calls, 'g3_minsec': intl_minsec, 'g3_charges': intl_charges} ORDER BY src_file DESC, src_line DESC) AS r
  FROM inbound_usage HAVING count(*) > 0
),
last_directoryassistance AS (
  SELECT CAST(NULL AS VARCHAR) AS invoice_id, count(*) AS n, first({'g1_calls': assist_calls, 'g1_minsec': assist_minsec, 'g1_charges': assist_charges} ORDER BY src_file DESC, src_line DESC) AS r
  FROM directory_usage HAVING count(*) > 0
),
last_callingcard AS (
  SELECT CAST(NULL AS VARCHAR) AS invoice_id, count(*) AS n, first({'g1_calls': domestic_calls, 'g1_minsec': domestic_minsec, 'g1_charges': domestic_charges, 'g2_calls': intl_calls, 'g2_minsec': intl_minsec, 'g2_charges': intl_charges, 'g3_calls': assist_calls, 'g3_minsec': assist_minsec, 'g3_charges': assist_charges} ORDER BY src_file DESC, src_line DESC) AS r
  FROM calling_card_usage HAVING count(*) > 0
),
last_ringto AS (
  SELECT CAST(NULL AS VARCHAR) AS invoice_id, count(*) AS n, first({'g1_calls': switched_calls, 'g1_minsec': switched_minsec, 'g1_charges': switched_charges, 'g2_calls': dedicated_calls, 'g2_minsec': dedicated_minsec, 'g2_charges': dedicated_charges, 'g3_calls': intl_calls, 'g3_minsec': intl_minsec, 'g3_charges': intl_charges} ORDER BY src_file DESC, src_line DESC) AS r
  FROM ring_to_usage HAVING count(*) > 0
),
last_nonusage AS (
  SELECT CAST(NULL AS VARCHAR) AS invoice_id, count(*) AS n, first({'g1_nonrecurring': dedicated_nonrecurring, 'g1_monthly': dedicated_monthly, 'g2_nonrecurring': equipment_nonrecurring, 'g2_monthly': equipment_monthly, 'g3_nonrecurring': dial_nonrecurring, 'g3_monthly': dial_monthly, 'g4_nonrecurring': vpn_nonrecurring, 'g4_monthly': vpn_monthly} ORDER BY src_file DESC, src_line DESC) AS r
  FROM nonusage_charges HAVING count(*) > 0
),
all_lines AS (
SELECT i.invoice_id, 0 AS blk, 0 AS section_no, 0 AS row_no, 'Data,Value' AS line FROM invoices i
UNION ALL
SELECT i.invoice_id, 1, 1, 1, (CASE WHEN contains(trim(coalesce(CAST('InvoiceNumber' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('InvoiceNumber' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('InvoiceNumber' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('InvoiceNumber' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(f.InvoiceNumber AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(f.InvoiceNumber AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(f.InvoiceNumber AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(f.InvoiceNumber AS VARCHAR), ''), ' ') END) FROM invoices i LEFT JOIN firsts f ON true
UNION ALL
SELECT i.invoice_id, 1, 1, 2, (CASE WHEN contains(trim(coalesce(CAST('CurrentGrossCharges' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('CurrentGrossCharges' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('CurrentGrossCharges' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('CurrentGrossCharges' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN f.CurrentGrossCharges IS NULL THEN NULL WHEN abs(f.CurrentGrossCharges) >= 1e16 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentGrossCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentGrossCharges) >= 1e7 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentGrossCharges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN f.CurrentGrossCharges IS NULL THEN NULL WHEN abs(f.CurrentGrossCharges) >= 1e16 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentGrossCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentGrossCharges) >= 1e7 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentGrossCharges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN f.CurrentGrossCharges IS NULL THEN NULL WHEN abs(f.CurrentGrossCharges) >= 1e16 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentGrossCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentGrossCharges) >= 1e7 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentGrossCharges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN f.CurrentGrossCharges IS NULL THEN NULL WHEN abs(f.CurrentGrossCharges) >= 1e16 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentGrossCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentGrossCharges) >= 1e7 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentGrossCharges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i LEFT JOIN firsts f ON true
UNION ALL
SELECT i.invoice_id, 1, 1, 3, (CASE WHEN contains(trim(coalesce(CAST('DiscountsPromotionsFees' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('DiscountsPromotionsFees' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('DiscountsPromotionsFees' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('DiscountsPromotionsFees' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN f.DiscountsPromotionsFees IS NULL THEN NULL WHEN abs(f.DiscountsPromotionsFees) >= 1e16 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.') THEN CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR) ELSE replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.DiscountsPromotionsFees) >= 1e7 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.DiscountsPromotionsFees AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN f.DiscountsPromotionsFees IS NULL THEN NULL WHEN abs(f.DiscountsPromotionsFees) >= 1e16 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.') THEN CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR) ELSE replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.DiscountsPromotionsFees) >= 1e7 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.DiscountsPromotionsFees AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN f.DiscountsPromotionsFees IS NULL THEN NULL WHEN abs(f.DiscountsPromotionsFees) >= 1e16 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.') THEN CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR) ELSE replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.DiscountsPromotionsFees) >= 1e7 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.DiscountsPromotionsFees AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN f.DiscountsPromotionsFees IS NULL THEN NULL WHEN abs(f.DiscountsPromotionsFees) >= 1e16 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.') THEN CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR) ELSE replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.DiscountsPromotionsFees) >= 1e7 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.DiscountsPromotionsFees AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i LEFT JOIN firsts f ON true
UNION ALL
SELECT i.invoice_id, 1, 1, 4, (CASE WHEN contains(trim(coalesce(CAST('Taxes' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Taxes' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Taxes' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Taxes' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN f.Taxes IS NULL THEN NULL WHEN abs(f.Taxes) >= 1e16 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Taxes) AS VARCHAR), '.') THEN CAST(abs(f.Taxes) AS VARCHAR) ELSE replace(CAST(abs(f.Taxes) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Taxes) >= 1e7 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Taxes) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Taxes AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN f.Taxes IS NULL THEN NULL WHEN abs(f.Taxes) >= 1e16 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Taxes) AS VARCHAR), '.') THEN CAST(abs(f.Taxes) AS VARCHAR) ELSE replace(CAST(abs(f.Taxes) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Taxes) >= 1e7 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Taxes) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Taxes AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN f.Taxes IS NULL THEN NULL WHEN abs(f.Taxes) >= 1e16 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Taxes) AS VARCHAR), '.') THEN CAST(abs(f.Taxes) AS VARCHAR) ELSE replace(CAST(abs(f.Taxes) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Taxes) >= 1e7 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Taxes) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Taxes AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN f.Taxes IS NULL THEN NULL WHEN abs(f.Taxes) >= 1e16 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Taxes) AS VARCHAR), '.') THEN CAST(abs(f.Taxes) AS VARCHAR) ELSE replace(CAST(abs(f.Taxes) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Taxes) >= 1e7 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Taxes) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Taxes AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i LEFT JOIN firsts f ON true
UNION ALL
SELECT i.invoice_id, 1, 1, 5, (CASE WHEN contains(trim(coalesce(CAST('CurrentNetCharges' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('CurrentNetCharges' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('CurrentNetCharges' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('CurrentNetCharges' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN f.CurrentNetCharges IS NULL THEN NULL WHEN abs(f.CurrentNetCharges) >= 1e16 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentNetCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentNetCharges) >= 1e7 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentNetCharges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN f.CurrentNetCharges IS NULL THEN NULL WHEN abs(f.CurrentNetCharges) >= 1e16 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentNetCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentNetCharges) >= 1e7 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentNetCharges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN f.CurrentNetCharges IS NULL THEN NULL WHEN abs(f.CurrentNetCharges) >= 1e16 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentNetCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentNetCharges) >= 1e7 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentNetCharges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN f.CurrentNetCharges IS NULL THEN NULL WHEN abs(f.CurrentNetCharges) >= 1e16 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentNetCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentNetCharges) >= 1e7 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentNetCharges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i LEFT JOIN firsts f ON true
UNION ALL
SELECT i.invoice_id, 1, 1, 6, (CASE WHEN contains(trim(coalesce(CAST('PreviousBalance' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('PreviousBalance' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('PreviousBalance' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('PreviousBalance' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN f.PreviousBalance IS NULL THEN NULL WHEN abs(f.PreviousBalance) >= 1e16 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PreviousBalance) AS VARCHAR), '.') THEN CAST(abs(f.PreviousBalance) AS VARCHAR) ELSE replace(CAST(abs(f.PreviousBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PreviousBalance) >= 1e7 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PreviousBalance AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN f.PreviousBalance IS NULL THEN NULL WHEN abs(f.PreviousBalance) >= 1e16 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PreviousBalance) AS VARCHAR), '.') THEN CAST(abs(f.PreviousBalance) AS VARCHAR) ELSE replace(CAST(abs(f.PreviousBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PreviousBalance) >= 1e7 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PreviousBalance AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN f.PreviousBalance IS NULL THEN NULL WHEN abs(f.PreviousBalance) >= 1e16 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PreviousBalance) AS VARCHAR), '.') THEN CAST(abs(f.PreviousBalance) AS VARCHAR) ELSE replace(CAST(abs(f.PreviousBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PreviousBalance) >= 1e7 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PreviousBalance AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN f.PreviousBalance IS NULL THEN NULL WHEN abs(f.PreviousBalance) >= 1e16 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PreviousBalance) AS VARCHAR), '.') THEN CAST(abs(f.PreviousBalance) AS VARCHAR) ELSE replace(CAST(abs(f.PreviousBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PreviousBalance) >= 1e7 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PreviousBalance AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i LEFT JOIN firsts f ON true
UNION ALL
SELECT i.invoice_id, 1, 1, 7, (CASE WHEN contains(trim(coalesce(CAST('PaymentsReceived' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('PaymentsReceived' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('PaymentsReceived' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('PaymentsReceived' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN f.PaymentsReceived IS NULL THEN NULL WHEN abs(f.PaymentsReceived) >= 1e16 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.') THEN CAST(abs(f.PaymentsReceived) AS VARCHAR) ELSE replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PaymentsReceived) >= 1e7 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PaymentsReceived AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN f.PaymentsReceived IS NULL THEN NULL WHEN abs(f.PaymentsReceived) >= 1e16 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.') THEN CAST(abs(f.PaymentsReceived) AS VARCHAR) ELSE replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PaymentsReceived) >= 1e7 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PaymentsReceived AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN f.PaymentsReceived IS NULL THEN NULL WHEN abs(f.PaymentsReceived) >= 1e16 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.') THEN CAST(abs(f.PaymentsReceived) AS VARCHAR) ELSE replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PaymentsReceived) >= 1e7 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PaymentsReceived AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN f.PaymentsReceived IS NULL THEN NULL WHEN abs(f.PaymentsReceived) >= 1e16 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.') THEN CAST(abs(f.PaymentsReceived) AS VARCHAR) ELSE replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PaymentsReceived) >= 1e7 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PaymentsReceived AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i LEFT JOIN firsts f ON true
UNION ALL
SELECT i.invoice_id, 1, 1, 8, (CASE WHEN contains(trim(coalesce(CAST('Adjustments' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Adjustments' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Adjustments' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Adjustments' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN f.Adjustments IS NULL THEN NULL WHEN abs(f.Adjustments) >= 1e16 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Adjustments) AS VARCHAR), '.') THEN CAST(abs(f.Adjustments) AS VARCHAR) ELSE replace(CAST(abs(f.Adjustments) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Adjustments) >= 1e7 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Adjustments) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Adjustments AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN f.Adjustments IS NULL THEN NULL WHEN abs(f.Adjustments) >= 1e16 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Adjustments) AS VARCHAR), '.') THEN CAST(abs(f.Adjustments) AS VARCHAR) ELSE replace(CAST(abs(f.Adjustments) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Adjustments) >= 1e7 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Adjustments) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Adjustments AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN f.Adjustments IS NULL THEN NULL WHEN abs(f.Adjustments) >= 1e16 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Adjustments) AS VARCHAR), '.') THEN CAST(abs(f.Adjustments) AS VARCHAR) ELSE replace(CAST(abs(f.Adjustments) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Adjustments) >= 1e7 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Adjustments) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Adjustments AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN f.Adjustments IS NULL THEN NULL WHEN abs(f.Adjustments) >= 1e16 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Adjustments) AS VARCHAR), '.') THEN CAST(abs(f.Adjustments) AS VARCHAR) ELSE replace(CAST(abs(f.Adjustments) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Adjustments) >= 1e7 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Adjustments) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Adjustments AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i LEFT JOIN firsts f ON true
UNION ALL
SELECT i.invoice_id, 1, 1, 9, (CASE WHEN contains(trim(coalesce(CAST('TotalBalance' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('TotalBalance' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('TotalBalance' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('TotalBalance' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN f.TotalBalance IS NULL THEN NULL WHEN abs(f.TotalBalance) >= 1e16 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.TotalBalance) AS VARCHAR), '.') THEN CAST(abs(f.TotalBalance) AS VARCHAR) ELSE replace(CAST(abs(f.TotalBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.TotalBalance) >= 1e7 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.TotalBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.TotalBalance AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN f.TotalBalance IS NULL THEN NULL WHEN abs(f.TotalBalance) >= 1e16 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.TotalBalance) AS VARCHAR), '.') THEN CAST(abs(f.TotalBalance) AS VARCHAR) ELSE replace(CAST(abs(f.TotalBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.TotalBalance) >= 1e7 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.TotalBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.TotalBalance AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN f.TotalBalance IS NULL THEN NULL WHEN abs(f.TotalBalance) >= 1e16 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.TotalBalance) AS VARCHAR), '.') THEN CAST(abs(f.TotalBalance) AS VARCHAR) ELSE replace(CAST(abs(f.TotalBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.TotalBalance) >= 1e7 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.TotalBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.TotalBalance AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN f.TotalBalance IS NULL THEN NULL WHEN abs(f.TotalBalance) >= 1e16 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.TotalBalance) AS VARCHAR), '.') THEN CAST(abs(f.TotalBalance) AS VARCHAR) ELSE replace(CAST(abs(f.TotalBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.TotalBalance) >= 1e7 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.TotalBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.TotalBalance AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i LEFT JOIN firsts f ON true
UNION ALL
SELECT i.invoice_id, 2, 0, 0, 'Description,Calls,MinSec,Charges' FROM invoices i
UNION ALL
SELECT i.invoice_id, 3, 2, 0, (CASE WHEN contains(trim(coalesce(CAST('Outbound' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Outbound' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Outbound' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Outbound' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) FROM invoices i
UNION ALL
SELECT i.invoice_id, 3, 2, 1, (CASE WHEN contains(trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_outbound l ON true
UNION ALL
SELECT i.invoice_id, 3, 2, 2, (CASE WHEN contains(trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_outbound l ON true
UNION ALL
SELECT i.invoice_id, 3, 2, 3, (CASE WHEN contains(trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_outbound l ON true
UNION ALL
SELECT i.invoice_id, 3, 2, 1, ',0,,0.0' FROM invoices i WHERE NOT EXISTS (SELECT 1 FROM last_outbound)
UNION ALL
SELECT i.invoice_id, 3, 3, 0, (CASE WHEN contains(trim(coalesce(CAST('Inbound' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Inbound' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Inbound' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Inbound' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) FROM invoices i
UNION ALL
SELECT i.invoice_id, 3, 3, 1, (CASE WHEN contains(trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_inbound l ON true
UNION ALL
SELECT i.invoice_id, 3, 3, 2, (CASE WHEN contains(trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_inbound l ON true
UNION ALL
SELECT i.invoice_id, 3, 3, 3, (CASE WHEN contains(trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_inbound l ON true
UNION ALL
SELECT i.invoice_id, 3, 3, 1, ',0,,0.0' FROM invoices i WHERE NOT EXISTS (SELECT 1 FROM last_inbound)
UNION ALL
SELECT i.invoice_id, 3, 4, 0, (CASE WHEN contains(trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) FROM invoices i
UNION ALL
SELECT i.invoice_id, 3, 4, 1, (CASE WHEN contains(trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_directoryassistance l ON true
UNION ALL
SELECT i.invoice_id, 3, 4, 1, ',0,,0.0' FROM invoices i WHERE NOT EXISTS (SELECT 1 FROM last_directoryassistance)
UNION ALL
SELECT i.invoice_id, 3, 5, 0, (CASE WHEN contains(trim(coalesce(CAST('Calling Card' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Calling Card' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Calling Card' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Calling Card' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) FROM invoices i
UNION ALL
SELECT i.invoice_id, 3, 5, 1, (CASE WHEN contains(trim(coalesce(CAST('Domestic' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Domestic' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Domestic' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Domestic' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_callingcard l ON true
UNION ALL
SELECT i.invoice_id, 3, 5, 2, (CASE WHEN contains(trim(coalesce(CAST('International(including Canada & Mexico)' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('International(including Canada & Mexico)' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('International(including Canada & Mexico)' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('International(including Canada & Mexico)' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_callingcard l ON true
UNION ALL
SELECT i.invoice_id, 3, 5, 3, (CASE WHEN contains(trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Directory Assistance' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_callingcard l ON true
UNION ALL
SELECT i.invoice_id, 3, 5, 1, ',0,,0.0' FROM invoices i WHERE NOT EXISTS (SELECT 1 FROM last_callingcard)
UNION ALL
SELECT i.invoice_id, 3, 6, 0, (CASE WHEN contains(trim(coalesce(CAST('Ring To' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Ring To' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Ring To' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Ring To' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) FROM invoices i
UNION ALL
SELECT i.invoice_id, 3, 6, 1, (CASE WHEN contains(trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Domestic Switched' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g1_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g1_charges IS NULL THEN NULL WHEN abs(l.r.g1_charges) >= 1e16 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_charges) >= 1e7 THEN (CASE WHEN l.r.g1_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_ringto l ON true
UNION ALL
SELECT i.invoice_id, 3, 6, 2, (CASE WHEN contains(trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Domestic Dedicated' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g2_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g2_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g2_charges IS NULL THEN NULL WHEN abs(l.r.g2_charges) >= 1e16 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_charges) >= 1e7 THEN (CASE WHEN l.r.g2_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_ringto l ON true
UNION ALL
SELECT i.invoice_id, 3, 6, 3, (CASE WHEN contains(trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('International(including Canada & Mexico' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g3_calls AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(l.r.g3_minsec AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g3_charges IS NULL THEN NULL WHEN abs(l.r.g3_charges) >= 1e16 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_charges) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_charges) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_charges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_charges) >= 1e7 THEN (CASE WHEN l.r.g3_charges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_charges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_charges AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_ringto l ON true
UNION ALL
SELECT i.invoice_id, 3, 6, 1, ',0,,0.0' FROM invoices i WHERE NOT EXISTS (SELECT 1 FROM last_ringto)
UNION ALL
SELECT i.invoice_id, 4, 0, 0, 'Description,NonrecurringCharges,MonthlyCharges' FROM invoices i
UNION ALL
SELECT i.invoice_id, 5, 7, 0, (CASE WHEN contains(trim(coalesce(CAST('Non-Usages' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Non-Usages' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Non-Usages' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Non-Usages' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST(NULL AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST(NULL AS VARCHAR), ''), ' ') END) FROM invoices i
UNION ALL
SELECT i.invoice_id, 5, 7, 1, (CASE WHEN contains(trim(coalesce(CAST('Dedicated Services' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Dedicated Services' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Dedicated Services' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Dedicated Services' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g1_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g1_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g1_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g1_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g1_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g1_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g1_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g1_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g1_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g1_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g1_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g1_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g1_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g1_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g1_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g1_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g1_monthly IS NULL THEN NULL WHEN abs(l.r.g1_monthly) >= 1e16 THEN (CASE WHEN l.r.g1_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_monthly) >= 1e7 THEN (CASE WHEN l.r.g1_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g1_monthly IS NULL THEN NULL WHEN abs(l.r.g1_monthly) >= 1e16 THEN (CASE WHEN l.r.g1_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_monthly) >= 1e7 THEN (CASE WHEN l.r.g1_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g1_monthly IS NULL THEN NULL WHEN abs(l.r.g1_monthly) >= 1e16 THEN (CASE WHEN l.r.g1_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_monthly) >= 1e7 THEN (CASE WHEN l.r.g1_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g1_monthly IS NULL THEN NULL WHEN abs(l.r.g1_monthly) >= 1e16 THEN (CASE WHEN l.r.g1_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g1_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g1_monthly) >= 1e7 THEN (CASE WHEN l.r.g1_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g1_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g1_monthly AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_nonusage l ON true
UNION ALL
SELECT i.invoice_id, 5, 7, 2, (CASE WHEN contains(trim(coalesce(CAST('Equipment/Other Charges' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Equipment/Other Charges' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Equipment/Other Charges' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Equipment/Other Charges' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g2_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g2_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g2_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g2_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g2_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g2_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g2_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g2_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g2_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g2_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g2_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g2_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g2_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g2_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g2_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g2_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g2_monthly IS NULL THEN NULL WHEN abs(l.r.g2_monthly) >= 1e16 THEN (CASE WHEN l.r.g2_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_monthly) >= 1e7 THEN (CASE WHEN l.r.g2_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g2_monthly IS NULL THEN NULL WHEN abs(l.r.g2_monthly) >= 1e16 THEN (CASE WHEN l.r.g2_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_monthly) >= 1e7 THEN (CASE WHEN l.r.g2_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g2_monthly IS NULL THEN NULL WHEN abs(l.r.g2_monthly) >= 1e16 THEN (CASE WHEN l.r.g2_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_monthly) >= 1e7 THEN (CASE WHEN l.r.g2_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g2_monthly IS NULL THEN NULL WHEN abs(l.r.g2_monthly) >= 1e16 THEN (CASE WHEN l.r.g2_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g2_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g2_monthly) >= 1e7 THEN (CASE WHEN l.r.g2_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g2_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g2_monthly AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_nonusage l ON true
UNION ALL
SELECT i.invoice_id, 5, 7, 3, (CASE WHEN contains(trim(coalesce(CAST('Dial Services' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('Dial Services' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('Dial Services' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('Dial Services' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g3_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g3_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g3_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g3_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g3_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g3_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g3_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g3_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g3_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g3_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g3_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g3_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g3_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g3_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g3_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g3_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g3_monthly IS NULL THEN NULL WHEN abs(l.r.g3_monthly) >= 1e16 THEN (CASE WHEN l.r.g3_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_monthly) >= 1e7 THEN (CASE WHEN l.r.g3_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g3_monthly IS NULL THEN NULL WHEN abs(l.r.g3_monthly) >= 1e16 THEN (CASE WHEN l.r.g3_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_monthly) >= 1e7 THEN (CASE WHEN l.r.g3_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g3_monthly IS NULL THEN NULL WHEN abs(l.r.g3_monthly) >= 1e16 THEN (CASE WHEN l.r.g3_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_monthly) >= 1e7 THEN (CASE WHEN l.r.g3_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g3_monthly IS NULL THEN NULL WHEN abs(l.r.g3_monthly) >= 1e16 THEN (CASE WHEN l.r.g3_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g3_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g3_monthly) >= 1e7 THEN (CASE WHEN l.r.g3_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g3_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g3_monthly AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_nonusage l ON true
UNION ALL
SELECT i.invoice_id, 5, 7, 4, (CASE WHEN contains(trim(coalesce(CAST('VPN Services' AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST('VPN Services' AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST('VPN Services' AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST('VPN Services' AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g4_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g4_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g4_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g4_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g4_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g4_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g4_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g4_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g4_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g4_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g4_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g4_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g4_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g4_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g4_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g4_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g4_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g4_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g4_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g4_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g4_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g4_nonrecurring IS NULL THEN NULL WHEN abs(l.r.g4_nonrecurring) >= 1e16 THEN (CASE WHEN l.r.g4_nonrecurring < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.') THEN CAST(abs(l.r.g4_nonrecurring) AS VARCHAR) ELSE replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g4_nonrecurring) >= 1e7 THEN (CASE WHEN l.r.g4_nonrecurring < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g4_nonrecurring) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g4_nonrecurring AS VARCHAR) END) AS VARCHAR), ''), ' ') END) || ',' || (CASE WHEN contains(trim(coalesce(CAST((CASE WHEN l.r.g4_monthly IS NULL THEN NULL WHEN abs(l.r.g4_monthly) >= 1e16 THEN (CASE WHEN l.r.g4_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g4_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g4_monthly) >= 1e7 THEN (CASE WHEN l.r.g4_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g4_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), ',') OR contains(trim(coalesce(CAST((CASE WHEN l.r.g4_monthly IS NULL THEN NULL WHEN abs(l.r.g4_monthly) >= 1e16 THEN (CASE WHEN l.r.g4_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g4_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g4_monthly) >= 1e7 THEN (CASE WHEN l.r.g4_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g4_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), '"') THEN '"' || replace(trim(coalesce(CAST((CASE WHEN l.r.g4_monthly IS NULL THEN NULL WHEN abs(l.r.g4_monthly) >= 1e16 THEN (CASE WHEN l.r.g4_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g4_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g4_monthly) >= 1e7 THEN (CASE WHEN l.r.g4_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g4_monthly AS VARCHAR) END) AS VARCHAR), ''), ' '), '"', '""') || '"' ELSE trim(coalesce(CAST((CASE WHEN l.r.g4_monthly IS NULL THEN NULL WHEN abs(l.r.g4_monthly) >= 1e16 THEN (CASE WHEN l.r.g4_monthly < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.') THEN CAST(abs(l.r.g4_monthly) AS VARCHAR) ELSE replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(l.r.g4_monthly) >= 1e7 THEN (CASE WHEN l.r.g4_monthly < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(l.r.g4_monthly) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(l.r.g4_monthly AS VARCHAR) END) AS VARCHAR), ''), ' ') END) FROM invoices i JOIN last_nonusage l ON true
UNION ALL
SELECT i.invoice_id, 5, 7, 1, ',0.0,0.0' FROM invoices i WHERE NOT EXISTS (SELECT 1 FROM last_nonusage)
)
SELECT CAST(row_number() OVER (ORDER BY blk, section_no, row_no) AS INTEGER) AS line_no, line FROM all_lines
), marked AS (
  SELECT line_no, line,
    CASE WHEN line_no <= 10 THEN 'summary'
         WHEN line_no < (SELECT min(line_no) FROM lines WHERE line = 'Description,NonrecurringCharges,MonthlyCharges') THEN 'usage'
         ELSE 'non_usage' END AS block
  FROM lines
)
SELECT block, CAST(row_number() OVER (PARTITION BY block ORDER BY line_no) AS INTEGER) AS line_no, line FROM marked

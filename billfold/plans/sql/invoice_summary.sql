WITH invoices AS (
  SELECT invoice_no AS invoice_id FROM invoice_register
  UNION
  SELECT InvoiceNumber FROM invoice_stats WHERE InvoiceNumber IS NOT NULL
), firsts AS (
  SELECT InvoiceNumber AS invoice_id, count(*) AS stats_rows,
    first(InvoiceNumber ORDER BY src_file, src_line) FILTER (WHERE InvoiceNumber IS NOT NULL) AS InvoiceNumber,
    first(CurrentGrossCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentGrossCharges IS NOT NULL) AS CurrentGrossCharges,
    first(DiscountsPromotionsFees ORDER BY src_file, src_line) FILTER (WHERE DiscountsPromotionsFees IS NOT NULL) AS DiscountsPromotionsFees,
    first(Taxes ORDER BY src_file, src_line) FILTER (WHERE Taxes IS NOT NULL) AS Taxes,
    first(CurrentNetCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentNetCharges IS NOT NULL) AS CurrentNetCharges,
    first(PreviousBalance ORDER BY src_file, src_line) FILTER (WHERE PreviousBalance IS NOT NULL) AS PreviousBalance,
    first(PaymentsReceived ORDER BY src_file, src_line) FILTER (WHERE PaymentsReceived IS NOT NULL) AS PaymentsReceived,
    first(Adjustments ORDER BY src_file, src_line) FILTER (WHERE Adjustments IS NOT NULL) AS Adjustments,
    first(TotalBalance ORDER BY src_file, src_line) FILTER (WHERE TotalBalance IS NOT NULL) AS TotalBalance
  FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
)
SELECT i.invoice_id, 1 AS row_no, 'InvoiceNumber' AS Data, coalesce(f.InvoiceNumber, '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 2 AS row_no, 'CurrentGrossCharges' AS Data, coalesce((CASE WHEN f.CurrentGrossCharges IS NULL THEN NULL WHEN abs(f.CurrentGrossCharges) >= 1e16 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentGrossCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentGrossCharges) >= 1e7 THEN (CASE WHEN f.CurrentGrossCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentGrossCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentGrossCharges AS VARCHAR) END), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 3 AS row_no, 'DiscountsPromotionsFees' AS Data, coalesce((CASE WHEN f.DiscountsPromotionsFees IS NULL THEN NULL WHEN abs(f.DiscountsPromotionsFees) >= 1e16 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.') THEN CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR) ELSE replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.DiscountsPromotionsFees) >= 1e7 THEN (CASE WHEN f.DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.DiscountsPromotionsFees) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.DiscountsPromotionsFees AS VARCHAR) END), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 4 AS row_no, 'Taxes' AS Data, coalesce((CASE WHEN f.Taxes IS NULL THEN NULL WHEN abs(f.Taxes) >= 1e16 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Taxes) AS VARCHAR), '.') THEN CAST(abs(f.Taxes) AS VARCHAR) ELSE replace(CAST(abs(f.Taxes) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Taxes) >= 1e7 THEN (CASE WHEN f.Taxes < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Taxes) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Taxes) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Taxes AS VARCHAR) END), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 5 AS row_no, 'CurrentNetCharges' AS Data, coalesce((CASE WHEN f.CurrentNetCharges IS NULL THEN NULL WHEN abs(f.CurrentNetCharges) >= 1e16 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.') THEN CAST(abs(f.CurrentNetCharges) AS VARCHAR) ELSE replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.CurrentNetCharges) >= 1e7 THEN (CASE WHEN f.CurrentNetCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.CurrentNetCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.CurrentNetCharges AS VARCHAR) END), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 6 AS row_no, 'PreviousBalance' AS Data, coalesce((CASE WHEN f.PreviousBalance IS NULL THEN NULL WHEN abs(f.PreviousBalance) >= 1e16 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PreviousBalance) AS VARCHAR), '.') THEN CAST(abs(f.PreviousBalance) AS VARCHAR) ELSE replace(CAST(abs(f.PreviousBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PreviousBalance) >= 1e7 THEN (CASE WHEN f.PreviousBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PreviousBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PreviousBalance AS VARCHAR) END), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 7 AS row_no, 'PaymentsReceived' AS Data, coalesce((CASE WHEN f.PaymentsReceived IS NULL THEN NULL WHEN abs(f.PaymentsReceived) >= 1e16 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.') THEN CAST(abs(f.PaymentsReceived) AS VARCHAR) ELSE replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.PaymentsReceived) >= 1e7 THEN (CASE WHEN f.PaymentsReceived < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.PaymentsReceived) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.PaymentsReceived AS VARCHAR) END), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 8 AS row_no, 'Adjustments' AS Data, coalesce((CASE WHEN f.Adjustments IS NULL THEN NULL WHEN abs(f.Adjustments) >= 1e16 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.Adjustments) AS VARCHAR), '.') THEN CAST(abs(f.Adjustments) AS VARCHAR) ELSE replace(CAST(abs(f.Adjustments) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.Adjustments) >= 1e7 THEN (CASE WHEN f.Adjustments < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.Adjustments) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.Adjustments) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.Adjustments AS VARCHAR) END), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 9 AS row_no, 'TotalBalance' AS Data, coalesce((CASE WHEN f.TotalBalance IS NULL THEN NULL WHEN abs(f.TotalBalance) >= 1e16 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(f.TotalBalance) AS VARCHAR), '.') THEN CAST(abs(f.TotalBalance) AS VARCHAR) ELSE replace(CAST(abs(f.TotalBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(f.TotalBalance) >= 1e7 THEN (CASE WHEN f.TotalBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(f.TotalBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(f.TotalBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(f.TotalBalance AS VARCHAR) END), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id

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
SELECT i.invoice_id, 2 AS row_no, 'CurrentGrossCharges' AS Data, coalesce(CAST(CAST(round(f.CurrentGrossCharges, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 3 AS row_no, 'DiscountsPromotionsFees' AS Data, coalesce(CAST(CAST(round(f.DiscountsPromotionsFees, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 4 AS row_no, 'Taxes' AS Data, coalesce(CAST(CAST(round(f.Taxes, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 5 AS row_no, 'CurrentNetCharges' AS Data, coalesce(CAST(CAST(round(f.CurrentNetCharges, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 6 AS row_no, 'PreviousBalance' AS Data, coalesce(CAST(CAST(round(f.PreviousBalance, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 7 AS row_no, 'PaymentsReceived' AS Data, coalesce(CAST(CAST(round(f.PaymentsReceived, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 8 AS row_no, 'Adjustments' AS Data, coalesce(CAST(CAST(round(f.Adjustments, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id
UNION ALL
SELECT i.invoice_id, 9 AS row_no, 'TotalBalance' AS Data, coalesce(CAST(CAST(round(f.TotalBalance, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS Value
  FROM invoices i LEFT JOIN firsts f ON f.invoice_id = i.invoice_id

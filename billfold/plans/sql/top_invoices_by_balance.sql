WITH firsts AS (
  SELECT InvoiceNumber AS invoice_id, first(TotalBalance ORDER BY src_file, src_line) FILTER (WHERE TotalBalance IS NOT NULL) AS TotalBalance
  FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY TotalBalance DESC, invoice_id) AS INTEGER) AS rank, invoice_id, TotalBalance
  FROM firsts WHERE TotalBalance IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 100

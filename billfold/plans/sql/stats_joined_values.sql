SELECT InvoiceNumber AS invoice_id, 1 AS column_no, 'InvoiceNumber' AS column_name,
  coalesce(string_agg(CAST(InvoiceNumber AS VARCHAR), ':' ORDER BY src_file, src_line) FILTER (WHERE InvoiceNumber IS NOT NULL), '') AS joined
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
UNION ALL
SELECT InvoiceNumber AS invoice_id, 2 AS column_no, 'CurrentGrossCharges' AS column_name,
  coalesce(string_agg((CASE WHEN CurrentGrossCharges IS NULL THEN NULL WHEN abs(CurrentGrossCharges) >= 1e16 THEN (CASE WHEN CurrentGrossCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(CurrentGrossCharges) AS VARCHAR), '.') THEN CAST(abs(CurrentGrossCharges) AS VARCHAR) ELSE replace(CAST(abs(CurrentGrossCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(CurrentGrossCharges) >= 1e7 THEN (CASE WHEN CurrentGrossCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(CurrentGrossCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(CurrentGrossCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(CurrentGrossCharges AS VARCHAR) END), ':' ORDER BY src_file, src_line) FILTER (WHERE CurrentGrossCharges IS NOT NULL), '') AS joined
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
UNION ALL
SELECT InvoiceNumber AS invoice_id, 3 AS column_no, 'DiscountsPromotionsFees' AS column_name,
  coalesce(string_agg((CASE WHEN DiscountsPromotionsFees IS NULL THEN NULL WHEN abs(DiscountsPromotionsFees) >= 1e16 THEN (CASE WHEN DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(DiscountsPromotionsFees) AS VARCHAR), '.') THEN CAST(abs(DiscountsPromotionsFees) AS VARCHAR) ELSE replace(CAST(abs(DiscountsPromotionsFees) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(DiscountsPromotionsFees) >= 1e7 THEN (CASE WHEN DiscountsPromotionsFees < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(DiscountsPromotionsFees) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(DiscountsPromotionsFees) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(DiscountsPromotionsFees AS VARCHAR) END), ':' ORDER BY src_file, src_line) FILTER (WHERE DiscountsPromotionsFees IS NOT NULL), '') AS joined
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
UNION ALL
SELECT InvoiceNumber AS invoice_id, 4 AS column_no, 'Taxes' AS column_name,
  coalesce(string_agg((CASE WHEN Taxes IS NULL THEN NULL WHEN abs(Taxes) >= 1e16 THEN (CASE WHEN Taxes < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(Taxes) AS VARCHAR), '.') THEN CAST(abs(Taxes) AS VARCHAR) ELSE replace(CAST(abs(Taxes) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(Taxes) >= 1e7 THEN (CASE WHEN Taxes < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(Taxes) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(Taxes) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(Taxes) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(Taxes AS VARCHAR) END), ':' ORDER BY src_file, src_line) FILTER (WHERE Taxes IS NOT NULL), '') AS joined
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
UNION ALL
SELECT InvoiceNumber AS invoice_id, 5 AS column_no, 'CurrentNetCharges' AS column_name,
  coalesce(string_agg((CASE WHEN CurrentNetCharges IS NULL THEN NULL WHEN abs(CurrentNetCharges) >= 1e16 THEN (CASE WHEN CurrentNetCharges < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(CurrentNetCharges) AS VARCHAR), '.') THEN CAST(abs(CurrentNetCharges) AS VARCHAR) ELSE replace(CAST(abs(CurrentNetCharges) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(CurrentNetCharges) >= 1e7 THEN (CASE WHEN CurrentNetCharges < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(CurrentNetCharges) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(CurrentNetCharges) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(CurrentNetCharges AS VARCHAR) END), ':' ORDER BY src_file, src_line) FILTER (WHERE CurrentNetCharges IS NOT NULL), '') AS joined
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
UNION ALL
SELECT InvoiceNumber AS invoice_id, 6 AS column_no, 'PreviousBalance' AS column_name,
  coalesce(string_agg((CASE WHEN PreviousBalance IS NULL THEN NULL WHEN abs(PreviousBalance) >= 1e16 THEN (CASE WHEN PreviousBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(PreviousBalance) AS VARCHAR), '.') THEN CAST(abs(PreviousBalance) AS VARCHAR) ELSE replace(CAST(abs(PreviousBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(PreviousBalance) >= 1e7 THEN (CASE WHEN PreviousBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(PreviousBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(PreviousBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(PreviousBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(PreviousBalance AS VARCHAR) END), ':' ORDER BY src_file, src_line) FILTER (WHERE PreviousBalance IS NOT NULL), '') AS joined
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
UNION ALL
SELECT InvoiceNumber AS invoice_id, 7 AS column_no, 'PaymentsReceived' AS column_name,
  coalesce(string_agg((CASE WHEN PaymentsReceived IS NULL THEN NULL WHEN abs(PaymentsReceived) >= 1e16 THEN (CASE WHEN PaymentsReceived < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(PaymentsReceived) AS VARCHAR), '.') THEN CAST(abs(PaymentsReceived) AS VARCHAR) ELSE replace(CAST(abs(PaymentsReceived) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(PaymentsReceived) >= 1e7 THEN (CASE WHEN PaymentsReceived < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(PaymentsReceived) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(PaymentsReceived) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(PaymentsReceived) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(PaymentsReceived AS VARCHAR) END), ':' ORDER BY src_file, src_line) FILTER (WHERE PaymentsReceived IS NOT NULL), '') AS joined
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
UNION ALL
SELECT InvoiceNumber AS invoice_id, 8 AS column_no, 'Adjustments' AS column_name,
  coalesce(string_agg((CASE WHEN Adjustments IS NULL THEN NULL WHEN abs(Adjustments) >= 1e16 THEN (CASE WHEN Adjustments < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(Adjustments) AS VARCHAR), '.') THEN CAST(abs(Adjustments) AS VARCHAR) ELSE replace(CAST(abs(Adjustments) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(Adjustments) >= 1e7 THEN (CASE WHEN Adjustments < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(Adjustments) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(Adjustments) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(Adjustments) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(Adjustments AS VARCHAR) END), ':' ORDER BY src_file, src_line) FILTER (WHERE Adjustments IS NOT NULL), '') AS joined
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber
UNION ALL
SELECT InvoiceNumber AS invoice_id, 9 AS column_no, 'TotalBalance' AS column_name,
  coalesce(string_agg((CASE WHEN TotalBalance IS NULL THEN NULL WHEN abs(TotalBalance) >= 1e16 THEN (CASE WHEN TotalBalance < 0 THEN '-' ELSE '' END) || replace(CASE WHEN contains(CAST(abs(TotalBalance) AS VARCHAR), '.') THEN CAST(abs(TotalBalance) AS VARCHAR) ELSE replace(CAST(abs(TotalBalance) AS VARCHAR), 'e', '.0e') END, 'e+', 'E') WHEN abs(TotalBalance) >= 1e7 THEN (CASE WHEN TotalBalance < 0 THEN '-' ELSE '' END) || left(rtrim(replace(CAST(abs(TotalBalance) AS VARCHAR), '.', ''), '0'), 1) || '.' || coalesce(nullif(substr(rtrim(replace(CAST(abs(TotalBalance) AS VARCHAR), '.', ''), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(TotalBalance) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(TotalBalance AS VARCHAR) END), ':' ORDER BY src_file, src_line) FILTER (WHERE TotalBalance IS NOT NULL), '') AS joined
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber

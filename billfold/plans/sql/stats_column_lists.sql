SELECT InvoiceNumber AS invoice_id,
  coalesce(list(InvoiceNumber ORDER BY src_file, src_line) FILTER (WHERE InvoiceNumber IS NOT NULL), []) AS InvoiceNumber,
  coalesce(list(CurrentGrossCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentGrossCharges IS NOT NULL), []) AS CurrentGrossCharges,
  coalesce(list(DiscountsPromotionsFees ORDER BY src_file, src_line) FILTER (WHERE DiscountsPromotionsFees IS NOT NULL), []) AS DiscountsPromotionsFees,
  coalesce(list(Taxes ORDER BY src_file, src_line) FILTER (WHERE Taxes IS NOT NULL), []) AS Taxes,
  coalesce(list(CurrentNetCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentNetCharges IS NOT NULL), []) AS CurrentNetCharges,
  coalesce(list(PreviousBalance ORDER BY src_file, src_line) FILTER (WHERE PreviousBalance IS NOT NULL), []) AS PreviousBalance,
  coalesce(list(PaymentsReceived ORDER BY src_file, src_line) FILTER (WHERE PaymentsReceived IS NOT NULL), []) AS PaymentsReceived,
  coalesce(list(Adjustments ORDER BY src_file, src_line) FILTER (WHERE Adjustments IS NOT NULL), []) AS Adjustments,
  coalesce(list(TotalBalance ORDER BY src_file, src_line) FILTER (WHERE TotalBalance IS NOT NULL), []) AS TotalBalance
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber

SELECT InvoiceNumber AS invoice_id,
  first(CurrentGrossCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentGrossCharges IS NOT NULL) AS CurrentGrossCharges,
  first(DiscountsPromotionsFees ORDER BY src_file, src_line) FILTER (WHERE DiscountsPromotionsFees IS NOT NULL) AS DiscountsPromotionsFees,
  first(Taxes ORDER BY src_file, src_line) FILTER (WHERE Taxes IS NOT NULL) AS Taxes,
  first(CurrentNetCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentNetCharges IS NOT NULL) AS CurrentNetCharges,
  first(PreviousBalance ORDER BY src_file, src_line) FILTER (WHERE PreviousBalance IS NOT NULL) AS PreviousBalance,
  first(PaymentsReceived ORDER BY src_file, src_line) FILTER (WHERE PaymentsReceived IS NOT NULL) AS PaymentsReceived,
  first(Adjustments ORDER BY src_file, src_line) FILTER (WHERE Adjustments IS NOT NULL) AS Adjustments,
  first(TotalBalance ORDER BY src_file, src_line) FILTER (WHERE TotalBalance IS NOT NULL) AS TotalBalance
FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY InvoiceNumber

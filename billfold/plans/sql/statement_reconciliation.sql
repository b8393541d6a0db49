WITH last_rows AS (
  SELECT invoice_id, coalesce(switched_charges, 0) + coalesce(dedicated_charges, 0) + coalesce(intl_charges, 0) AS charges FROM outbound_usage WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY src_file DESC, src_line DESC) = 1
  UNION ALL
  SELECT invoice_id, coalesce(switched_charges, 0) + coalesce(dedicated_charges, 0) + coalesce(intl_charges, 0) AS charges FROM inbound_usage WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY src_file DESC, src_line DESC) = 1
  UNION ALL
  SELECT invoice_id, coalesce(assist_charges, 0) AS charges FROM directory_usage WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY src_file DESC, src_line DESC) = 1
  UNION ALL
  SELECT invoice_id, coalesce(domestic_charges, 0) + coalesce(intl_charges, 0) + coalesce(assist_charges, 0) AS charges FROM calling_card_usage WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY src_file DESC, src_line DESC) = 1
  UNION ALL
  SELECT invoice_id, coalesce(switched_charges, 0) + coalesce(dedicated_charges, 0) + coalesce(intl_charges, 0) AS charges FROM ring_to_usage WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY src_file DESC, src_line DESC) = 1
  UNION ALL
  SELECT invoice_id, coalesce(dedicated_nonrecurring, 0) + coalesce(dedicated_monthly, 0) + coalesce(equipment_nonrecurring, 0) + coalesce(equipment_monthly, 0) + coalesce(dial_nonrecurring, 0) + coalesce(dial_monthly, 0) + coalesce(vpn_nonrecurring, 0) + coalesce(vpn_monthly, 0) AS charges FROM nonusage_charges WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY src_file DESC, src_line DESC) = 1
), details AS (
  SELECT invoice_id, sum(charges) AS charges FROM last_rows GROUP BY 1
), totals AS (
  SELECT InvoiceNumber AS invoice_id,
    first(CurrentGrossCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentGrossCharges IS NOT NULL) AS gross,
    first(DiscountsPromotionsFees ORDER BY src_file, src_line) FILTER (WHERE DiscountsPromotionsFees IS NOT NULL) AS discounts,
    first(Taxes ORDER BY src_file, src_line) FILTER (WHERE Taxes IS NOT NULL) AS taxes,
    first(CurrentNetCharges ORDER BY src_file, src_line) FILTER (WHERE CurrentNetCharges IS NOT NULL) AS net,
    first(PreviousBalance ORDER BY src_file, src_line) FILTER (WHERE PreviousBalance IS NOT NULL) AS previous,
    first(PaymentsReceived ORDER BY src_file, src_line) FILTER (WHERE PaymentsReceived IS NOT NULL) AS paid,
    first(Adjustments ORDER BY src_file, src_line) FILTER (WHERE Adjustments IS NOT NULL) AS adjusted,
    first(TotalBalance ORDER BY src_file, src_line) FILTER (WHERE TotalBalance IS NOT NULL) AS balance
  FROM invoice_stats WHERE InvoiceNumber IS NOT NULL GROUP BY 1
), invoices AS (
  SELECT invoice_no AS invoice_id FROM invoice_register WHERE invoice_no IS NOT NULL
  UNION SELECT invoice_id FROM totals UNION SELECT invoice_id FROM details
), differences AS (
  SELECT i.invoice_id,
    round(coalesce(charges, 0), 2) AS detail_charges,
    round(gross - coalesce(charges, 0), 2) + 0.0 AS gross_difference,
    round(net - (gross + discounts + taxes), 2) + 0.0 AS net_difference,
    round(balance - (previous + paid + adjusted + net), 2) + 0.0 AS balance_difference
  FROM invoices i LEFT JOIN details USING (invoice_id) LEFT JOIN totals USING (invoice_id)
)
SELECT *, CASE
  WHEN coalesce(net_difference, 0) <> 0 OR coalesce(balance_difference, 0) <> 0 THEN 'unbalanced'
  WHEN net_difference IS NULL OR balance_difference IS NULL THEN 'incomplete'
  ELSE 'balanced' END AS status
FROM differences

SELECT invoice_id, src_file, src_line, 1 AS bucket_no, 'Dedicated Services' AS Description, dedicated_nonrecurring AS NonrecurringCharges, dedicated_monthly AS MonthlyCharges FROM nonusage_charges
UNION ALL
SELECT invoice_id, src_file, src_line, 2 AS bucket_no, 'Equipment/Other Charges' AS Description, equipment_nonrecurring AS NonrecurringCharges, equipment_monthly AS MonthlyCharges FROM nonusage_charges
UNION ALL
SELECT invoice_id, src_file, src_line, 3 AS bucket_no, 'Dial Services' AS Description, dial_nonrecurring AS NonrecurringCharges, dial_monthly AS MonthlyCharges FROM nonusage_charges
UNION ALL
SELECT invoice_id, src_file, src_line, 4 AS bucket_no, 'VPN Services' AS Description, vpn_nonrecurring AS NonrecurringCharges, vpn_monthly AS MonthlyCharges FROM nonusage_charges

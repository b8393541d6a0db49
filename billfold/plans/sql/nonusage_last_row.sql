WITH last AS (
  SELECT invoice_id, count(*) AS rows,
    first({'dedicated_nonrecurring': dedicated_nonrecurring, 'dedicated_monthly': dedicated_monthly, 'equipment_nonrecurring': equipment_nonrecurring, 'equipment_monthly': equipment_monthly, 'dial_nonrecurring': dial_nonrecurring, 'dial_monthly': dial_monthly, 'vpn_nonrecurring': vpn_nonrecurring, 'vpn_monthly': vpn_monthly, 'src_file': src_file, 'src_line': src_line} ORDER BY src_file DESC, src_line DESC) AS r
  FROM nonusage_charges WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT invoice_id, r.dedicated_nonrecurring AS dedicated_nonrecurring, r.dedicated_monthly AS dedicated_monthly, r.equipment_nonrecurring AS equipment_nonrecurring, r.equipment_monthly AS equipment_monthly, r.dial_nonrecurring AS dial_nonrecurring, r.dial_monthly AS dial_monthly, r.vpn_nonrecurring AS vpn_nonrecurring, r.vpn_monthly AS vpn_monthly, r.src_file AS src_file, r.src_line AS src_line, rows FROM last

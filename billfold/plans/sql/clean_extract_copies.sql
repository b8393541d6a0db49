SELECT DISTINCT * FROM outbound_usage

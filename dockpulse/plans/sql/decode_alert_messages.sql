SELECT * EXCLUDE (received_at) FROM $decoded_alerts

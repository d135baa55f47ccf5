"""PII detection in text: email addresses, IP addresses, payment card numbers and phone numbers."""

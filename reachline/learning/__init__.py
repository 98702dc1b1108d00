"""Models trained on outreach history."""

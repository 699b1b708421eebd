"""The bronze (raw) and silver (cleaned) layers."""

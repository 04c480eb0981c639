"""Data quality audits for what the load does not validate: keys, references, totals and silently modified values."""

"""The sales, quarantine and run log tables, stored in a Spark catalog database."""

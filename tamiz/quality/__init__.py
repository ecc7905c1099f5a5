"""Read-only profiles and audits of the feed, the stored sales, the quarantine and the run log."""

"""Reports on stored sales.

All reports match names ignoring case, accents and trailing spaces, and display the spelling that
sorts first by code point. Amounts are exact sums of the stored totals.
"""

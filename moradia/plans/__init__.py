"""The housing-needs queries, as lazy DataFrame-to-DataFrame functions."""

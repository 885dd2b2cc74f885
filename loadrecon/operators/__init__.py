"""DataFrame-to-DataFrame operators of the reconciliation and its reports."""

"""DataFrame-to-DataFrame operators of the allowance rules, audits and summaries."""

"""DataFrame-to-DataFrame operators of the studies and audits."""

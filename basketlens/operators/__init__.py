"""DataFrame operators of the promotion analytics jobs, one module per stage."""

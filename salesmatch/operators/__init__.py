"""DataFrame-to-DataFrame steps of the sales report and the tick counts."""

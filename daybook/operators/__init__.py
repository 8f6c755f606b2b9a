"""DataFrame-to-DataFrame transformations. They take no paths; jobs in ``plans`` write their output."""

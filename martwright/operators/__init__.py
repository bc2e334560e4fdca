"""DataFrame transformations for cleaning, enrichment, and building the data mart and its reports."""

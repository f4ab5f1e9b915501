"""DataFrame-to-DataFrame operators: staging, star schema, marts, harvest
and data-quality reports."""

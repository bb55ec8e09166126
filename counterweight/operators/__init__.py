"""DataFrame-in, DataFrame-out operators. They do not depend on table names and write only to scratch tables."""

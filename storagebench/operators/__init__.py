"""DataFrame-to-DataFrame building blocks of the benchmark and its reports."""

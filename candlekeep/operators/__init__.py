"""DataFrame-to-DataFrame operators of the loader. None of them does I/O."""

"""DataFrame-to-DataFrame operators. None does I/O; each works on a table or a stream unless its
docstring says otherwise."""

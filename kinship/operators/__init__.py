"""DataFrame operators: edges, cleaning, similarity, encoding and reports."""

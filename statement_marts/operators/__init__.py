"""DataFrame operators: tokens, routing, label matching, metrics and marts."""

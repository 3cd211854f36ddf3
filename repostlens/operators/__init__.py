"""DataFrame operators: posts, graph, ranking, bots, cliques, text and topics."""

"""DataFrame operators: graph construction, candidate matching, BGP joins and graph dataflow."""

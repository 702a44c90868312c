"""Reusable distributed operators: version reduction, bounded broadcast,
consecutive keys, interval joins, connected components and itemset counting."""

"""DataFrame operators on point sets: sampling, assignment, centroid update."""

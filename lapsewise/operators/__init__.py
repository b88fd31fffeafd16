"""DataFrame operators: snapshot, evaluation, segments, preprocessing, sampling, models, analytics."""

"""DataFrame-to-DataFrame transformations, shared by the streaming and the batch jobs."""

"""DataFrame-to-DataFrame jobs over frames, replies, audio and recordings."""

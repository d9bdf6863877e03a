"""Structured Streaming: the detection stream's stages and checkpointed sinks."""

"""Trip messages: encoding, decoding, route sessions (batch and streaming) and sinks."""

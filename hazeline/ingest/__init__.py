"""Convert provider responses to messages, then decode and validate the messages for storage."""

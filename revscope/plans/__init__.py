"""End-to-end batch jobs. Each reads its inputs, writes its outputs, and is safe to rerun after an interruption."""

"""The stored graph as plain Python values, for tests that compare jobs with a direct computation."""

import re
from collections import defaultdict

import pandas as pd

COMPLEMENT = str.maketrans("ACGT", "TGCA")


def turned(seq):
    return seq.translate(COMPLEMENT)[::-1]


class PlainGraph:
    """Node sequences and, for each path (sample, hap, contig, start), its steps (node, reversed, first base's position)."""

    def __init__(self, folder):
        segments = pd.read_parquet(f"{folder}/gfa_segments.parquet")
        self.seqs = {int(n): s.upper() for n, s in zip(segments["node_id"], segments["seq"])}
        self.paths, self.walks = {}, {}
        for w in pd.read_parquet(f"{folder}/gfa_walks.parquet").itertuples():
            key, at, steps = (w.sample, int(w.hap), w.seq_id, int(w.seq_start)), int(w.seq_start), []
            for mark, node in re.findall("([<>])([0-9]+)", w.walk):
                steps.append((int(node), mark == "<", at))
                at += len(self.seqs[int(node)])
            self.paths[key], self.walks[key] = steps, w.walk

    def spelled(self, steps):
        return "".join(turned(self.seqs[n]) if back else self.seqs[n] for n, back, _ in steps)

    def reference_bases(self, haplotypes=None):
        """(node, forward offset) -> positions (contig, base) of the reference's visits."""
        found = defaultdict(list)
        for (genome, hap, contig, _), steps in self.paths.items():
            if genome == "HR1" and (haplotypes is None or hap in haplotypes):
                for node, back, at in steps:
                    n = len(self.seqs[node])
                    for k in range(n):
                        found[node, n - 1 - k if back else k].append((contig, at + k))
        return found

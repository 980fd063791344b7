"""Precomputed canonical digests of public licences that are too long to embed as text."""

# Digests from ``scan.build_catalogue`` for each published text, keyed by SPDX identifier. A second
# digest covers the text without the appendix after "END OF TERMS AND CONDITIONS", which projects
# often omit. Recompute these whenever the canonical form changes.
LONG_LICENCE_DIGESTS = {
    "Apache-2.0": [
        "0872d5f29249d3e6a555149f4cc2f8040b9bad1f1862746cf930bf8c9637b589",
        "dba2767b2e5a764d116e7d98d941ad962204cf737e77796bcb6113a606158fde",
    ],
    "Artistic-1.0-Perl": [
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2"
    ],
    "CC0-1.0": ["06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188"],
    "GFDL-1.2-only": [
        "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de"
    ],
    "GFDL-1.3-only": [
        "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723"
    ],
    "GPL-1.0-only": [
        "d8785135070290aef41fd8427be4a7a38773acd88b7e9ccb7e93dc3af324d933",
        "0fd74e6f24738ca0c19c7a9868b74d7ce88749df0e6c8637712f9464fa5bf2aa",
    ],
    "GPL-2.0-only": [
        "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f",
        "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119",
    ],
    "GPL-3.0-only": [
        "875df70df17167d49eb375b5d7eeec9a3f83e3c2b160e2349a2edf6879c38a64",
        "45edc86f292eec71dbadca392f1f18bdfd5bb6a6282344d9638992b552d27a42",
    ],
    "LGPL-2.0-only": [
        "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
        "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93",
    ],
    "LGPL-2.1-only": [
        "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
        "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
    ],
    "LGPL-3.0-only": [
        "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"
    ],
    "MPL-1.1": ["6a2e5fe9aa888137ba68880094f7658663599c6ecb33780114819b143a4e6829"],
    "MPL-2.0": ["5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200"],
}

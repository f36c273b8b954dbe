"""Digests of whole licences too long to keep as texts.

Each is known with and without its appendix, with the addresses that it was
published with and, where it has one, with and without the model copyright line.
"""

#: Identifier, and of the normalised text: how it begins, its length and SHA-256.
FULL_TEXTS: list[tuple[str, str, int, str]] = [
    ("Apache-2.0", "apache license 2 0 january 2004 http www", 8834,
     "3f5cddc8112db98e2c754f59a9a437a62bb7abce665a19b59abeb209c3860b7f"),
    ("Apache-2.0", "apache license 2 0 january 2004 http www", 8862,
     "43ef0505b018d0b38058865ae4073e83543d5cdbcfdc5824dda5ec8435182753"),
    ("Apache-2.0", "apache license 2 0 january 2004 http www", 9870,
     "2a90c998a77aa45277f5bd57f9af97944aba77ebaca074322612386ddad91136"),
    ("Apache-2.0", "apache license 2 0 january 2004 http www", 9910,
     "97cce2a1511a6626060caa4989f70c44cbdd42565cb0152ca47ee04e35f5780e"),
    ("Artistic-1.0-Perl", "the artistic license preamble the intent", 5825,
     "64c3cef3f40196e89f99445eb68154c242eff24c735587cd11fb57436f3b05b8"),
    ("BSD-3-Clause", "redistribution and use in source and bin", 1361,
     "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("CC0-1.0", "creative commons legal code cc0 1 0 univ", 6691,
     "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e"),
    ("GFDL-1.2", "gnu free documentation license 1 2 novem", 19553,
     "6debaae398d9c5029909919b76150b52ee66d464f45a1a0067beb53c62fa08d0"),
    ("GFDL-1.2", "gnu free documentation license 1 2 novem", 19554,
     "cb788bffe50cea6c4a6854ec607cb62524faf5f4b2f526e2c61269e9f78f8274"),
    ("GFDL-1.3", "gnu free documentation license 1 3 3 nov", 21989,
     "990ebfd93dd3f6b49df5e57b75661e682fd565322bc9fab97d68961bbac78ed3"),
    ("GPL-1.0", "gnu general public license 1 february 19", 9378,
     "abab4bad5a02144365244d3474abfeaf6fc51d70e447c112e1d1489672cad4ad"),
    ("GPL-1.0", "gnu general public license 1 february 19", 9379,
     "92570ddbee3bfb5063ddf16888ba014c6472c8798490bed06311bd2b01e2da4f"),
    ("GPL-1.0", "gnu general public license 1 february 19", 9406,
     "b484e3e65dd566054110c079d8f568bb9ac6eb4d7448fe8ee05129f01eff51f2"),
    ("GPL-1.0", "gnu general public license 1 february 19", 9407,
     "cccb86e653244f3ad436b401de37cf94990cfab11a444a27dc6d6887ec9516d0"),
    ("GPL-1.0", "gnu general public license 1 february 19", 11740,
     "f79a56baa549eff2199a7e27da5e0bd03b04d51147bee186287a83f06f30ed75"),
    ("GPL-1.0", "gnu general public license 1 february 19", 11741,
     "09d5edd1d5949eb9d955904f8f091d7fe507fefe7b5f55be67d1168f66981120"),
    ("GPL-2.0", "gnu general public license 2 june 1991 5", 14442,
     "8f5523e092dc4cd41d701f47fee259f8667a8cf4cd01fee4442391a75f097f60"),
    ("GPL-2.0", "gnu general public license 2 june 1991 5", 14447,
     "437b4cb39b3a07a66939a3a0a4208d29ca5521524634d346462c7945ac28612c"),
    ("GPL-2.0", "gnu general public license 2 june 1991 5", 14470,
     "d71c963e25acd05792c5dd579bf252b57d0e510e450784b52af3ebd26273ff9b"),
    ("GPL-2.0", "gnu general public license 2 june 1991 5", 14475,
     "3101c2a21591415a45d1888e8290a48547d88961689d5087a2c1c16889c28a58"),
    ("GPL-2.0", "gnu general public license 2 june 1991 5", 17083,
     "694e72472993dfb83029f102e5fb7627c745f3feb2d8ed988b56647845a42d33"),
    ("GPL-2.0", "gnu general public license 2 june 1991 5", 17093,
     "02a257297733ef4b9db6b9992b5410835a77ef6af0555dd54340ac9ae0ef4979"),
    ("GPL-3.0", "gnu general public license 3 29 june 200", 30908,
     "3f2c658fb134fb85ee7e68e05bb06031f2c77fea91fe6a048b3ed59cbcc265fd"),
    ("GPL-3.0", "gnu general public license 3 29 june 200", 30936,
     "725dd8e1ac3b03a835d426260ccc67a64db88a5c9f210dfe0e4d0649c8ad68a1"),
    ("GPL-3.0", "gnu general public license 3 29 june 200", 33366,
     "35238d97ce151b19a7d10f98c1e4530aad48ebddd8a5845a8f677a9fb852d63b"),
    ("LGPL-2.0", "gnu library general public license 2 jun", 22212,
     "b5ff07afdaee89061aadda5217c042a3d4fd1f971e4313359bea5c82f7ce2212"),
    ("LGPL-2.0", "gnu library general public license 2 jun", 22217,
     "55ab0fab1c8f52e888b0b8c65cf72665d86c9cb257d2a1ddd746d469909eff1c"),
    ("LGPL-2.0", "gnu library general public license 2 jun", 22240,
     "acd6dfc11a4780d24b39e0377825a8b49e4f28c71326f963b3b7fd345a00387d"),
    ("LGPL-2.0", "gnu library general public license 2 jun", 22245,
     "71e409d0b73832c4ec249cc95f3f3fe8ea356154c368a89375087626c09039fc"),
    ("LGPL-2.0", "gnu library general public license 2 jun", 24080,
     "38d17b085f3c8ca67a24e6bd2e4159cdd8b2d3ec1430f8dd66e79b64f27ccc03"),
    ("LGPL-2.0", "gnu library general public license 2 jun", 24090,
     "7910994d633a562ed1e5fbf186e5cbad404168bef4c0153edfcd9bc45d636cc9"),
    ("LGPL-2.1", "gnu lesser general public license 2 1 fe", 23300,
     "aa6b6626c44e4a040eef4b5f4ca7e1afe9987948c00ec43c22f4636cefb448dd"),
    ("LGPL-2.1", "gnu lesser general public license 2 1 fe", 23305,
     "62a57c4647e10da044f360c497ac61777093fb62ce4b5972f09696970485b5de"),
    ("LGPL-2.1", "gnu lesser general public license 2 1 fe", 23328,
     "ca7f3d3e9349748c83563f48ef1627650e8f7d942082ebdf3972dd85bfda385e"),
    ("LGPL-2.1", "gnu lesser general public license 2 1 fe", 23333,
     "545b8868cd0875a51d785dc23118646c5fe9bb329c32818d627c1525c976c092"),
    ("LGPL-2.1", "gnu lesser general public license 2 1 fe", 25167,
     "94f70b4545b6321453319d5abbb32b068e12844fdce12a34a25754efd7458561"),
    ("LGPL-2.1", "gnu lesser general public license 2 1 fe", 25177,
     "ad1c1812f6afd45d1be54c9c4f4428c0ebea04f040dfee7d55301c3c5fa94e1a"),
    ("LGPL-3.0", "gnu lesser general public license 3 29 j", 7072,
     "297070d60ea6411d4a894602e68d90071b22d5d24b039421e865ee2caeaa5077"),
    ("MPL-1.1", "mozilla public license 1 1 1 definitions", 22415,
     "0c27fda525062b110d1b8ca903be6b0926e5a8436d3a1d7cf8d5d48a59a38d36"),
    ("MPL-2.0", "mozilla public license 2 0 1 definitions", 14286,
     "37aae3923514d3affb63b10b3dac704f5c80f027cd06a5ca59f2d7290c833c31"),
]
